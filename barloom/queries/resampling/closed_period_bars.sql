-- uses: latest_bars
SELECT ticker, date, country, open, high, low, close, adj_close, volume,
       count(*) OVER (PARTITION BY ticker) AS series_rows
FROM latest_bars WHERE date BETWEEN DATE '1970-02-01' AND DATE '2025-10-31'
QUALIFY series_rows >= 2
