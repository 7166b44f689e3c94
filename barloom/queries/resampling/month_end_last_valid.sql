-- uses: latest_bars
SELECT ticker, last_day(b.date) AS date, b.date AS source_date, country,
       open, high, low, close, adj_close, volume
FROM latest_bars b WHERE close IS NOT NULL
QUALIFY b.date = max(b.date) OVER (PARTITION BY ticker, last_day(b.date))
