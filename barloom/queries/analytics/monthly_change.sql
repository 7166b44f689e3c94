SELECT ticker, date_trunc('month', date)::DATE AS month_start_date, country,
       close::DOUBLE AS monthly_close,
       lag(close::DOUBLE) OVER (PARTITION BY ticker ORDER BY date) AS prev_monthly_close,
       monthly_close - prev_monthly_close AS monthly_change_amt,
       100 * monthly_change_amt / nullif(prev_monthly_close, 0) AS monthly_change_pct
FROM (SELECT * FROM stock_data WHERE close IS NOT NULL
      QUALIFY date = max(date) OVER (PARTITION BY ticker, date_trunc('month', date)))
