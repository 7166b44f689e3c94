-- uses: daily_monthly_join
SELECT ticker, date, close, monthly_change_pct FROM daily_monthly_join WHERE year(date) = 2025
QUALIFY date = max(date) OVER (PARTITION BY ticker, month_start_date)
