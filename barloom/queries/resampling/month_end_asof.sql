-- uses: latest_bars
WITH spans AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM latest_bars GROUP BY ticker
), ends AS (
    SELECT ticker, last_date,
           last_day(unnest(generate_series(date_trunc('month', first_date), last_date, INTERVAL 1 MONTH)))
               AS month_end
    FROM spans
)
SELECT e.ticker, month_end AS date, b.date AS source_date, country,
       open, high, low, close, adj_close, volume
FROM ends e ASOF JOIN latest_bars b ON e.ticker = b.ticker AND month_end >= b.date
WHERE month_end <= last_date
