-- uses: monthly_change
SELECT ticker, month_start_date, row_number() OVER (ORDER BY month_start_date DESC)::INT AS recency,
       monthly_close, monthly_change_pct
FROM monthly_change WHERE ticker = '00990001.SZ' QUALIFY recency <= 6
