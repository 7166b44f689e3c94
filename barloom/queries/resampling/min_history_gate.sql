-- uses: latest_bars
SELECT ticker, date, country, open, high, low, close, adj_close, volume,
       count(*) OVER (PARTITION BY ticker) AS series_rows
FROM latest_bars QUALIFY series_rows >= 2
