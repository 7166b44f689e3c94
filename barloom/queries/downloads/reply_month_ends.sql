-- uses: distinct_bars, payload_month_ends
WITH days AS (
    SELECT * FROM distinct_bars QUALIFY bar_id = max(bar_id) OVER (PARTITION BY call_id, date)
), spans AS (
    SELECT call_id, min(date) AS first_date, max(date) AS last_date FROM days GROUP BY call_id
), ends AS (
    SELECT call_id, last_date,
           last_day(unnest(generate_series(date_trunc('month', first_date), last_date, INTERVAL 1 MONTH)))
               AS month_end
    FROM spans
)
SELECT 'primary' AS source, e.call_id AS reply_id, month_end AS date,
       open, high, low, close, adj_close, volume
FROM ends e ASOF JOIN days d ON e.call_id = d.call_id AND month_end >= d.date
WHERE month_end <= last_date
UNION ALL
SELECT 'fallback', payload_id, date, open, high, low, close, adj_close, volume FROM payload_month_ends
