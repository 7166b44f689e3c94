-- uses: monthly_change, active_tickers, ticker_freshness, snapshot_diff
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY round(monthly_change_pct, 6) DESC, ticker)::INT
           AS rank,
       ticker, monthly_close, monthly_change_pct
FROM monthly_change JOIN active_tickers USING (country, ticker)
JOIN ticker_freshness USING (country, ticker) ANTI JOIN snapshot_diff USING (country, ticker)
WHERE fresh AND month_start_date = DATE '2025-10-01' AND monthly_change_pct IS NOT NULL
QUALIFY rank <= 10
