-- uses: monthly_change, stream_bar_upsert
WITH closing AS (
    SELECT * FROM stream_bar_upsert WHERE close IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY ticker, date_trunc('month', date))
), refreshed AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month_start_date, country,
           close::DOUBLE AS monthly_close,
           lag(close::DOUBLE) OVER (PARTITION BY ticker ORDER BY date) AS previous
    FROM closing
)
SELECT ticker, month_start_date,
       CASE WHEN b.ticker IS NULL THEN 'inserted' WHEN a.ticker IS NULL THEN 'removed' ELSE 'updated' END
           AS change,
       b.monthly_close AS old_close, a.monthly_close AS new_close, b.monthly_change_pct AS old_pct,
       100 * (a.monthly_close - previous) / nullif(previous, 0) AS new_pct
FROM monthly_change b FULL JOIN refreshed a USING (ticker, month_start_date)
WHERE b.country IS DISTINCT FROM a.country OR b.monthly_close IS DISTINCT FROM a.monthly_close
   OR b.prev_monthly_close IS DISTINCT FROM previous
