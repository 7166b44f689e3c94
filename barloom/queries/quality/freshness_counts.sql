-- uses: markets, normalize_bars, ticker_freshness
SELECT country, count(DISTINCT ticker) AS downloaded, count(DISTINCT ticker) FILTER (NOT fresh) AS stale,
       count(date) FILTER (fresh) AS fresh_rows, count(date) FILTER (NOT fresh) AS stale_rows
FROM markets LEFT JOIN ticker_freshness USING (country)
LEFT JOIN (SELECT * FROM normalize_bars WHERE snapshot = 'new') USING (country, ticker)
GROUP BY country
