-- uses: download_targets, ticker_freshness
SELECT country, active, threshold, count(ticker) AS downloaded, count(*) FILTER (f.fresh) AS fresh
FROM download_targets LEFT JOIN ticker_freshness f USING (country) GROUP BY ALL
