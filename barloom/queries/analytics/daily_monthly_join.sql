-- uses: monthly_change
SELECT s.ticker, date, close, month_start_date, monthly_close, monthly_change_pct
FROM stock_data s
JOIN monthly_change m ON m.ticker = s.ticker AND month_start_date = date_trunc('month', date)
