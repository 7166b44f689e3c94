-- uses: month_end_last_valid
SELECT ticker, date_trunc('month', date)::DATE AS month_start_date, country, close AS monthly_close,
       lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_monthly_close,
       monthly_close - prev_monthly_close AS monthly_change_amt,
       100 * monthly_change_amt / nullif(prev_monthly_close, 0) AS monthly_change_pct
FROM month_end_last_valid
