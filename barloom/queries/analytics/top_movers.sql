-- uses: monthly_change
SELECT row_number() OVER (ORDER BY round(monthly_change_pct, 6) DESC, ticker)::INT AS rank,
       ticker, month_start_date, monthly_close, prev_monthly_close, monthly_change_pct
FROM monthly_change
WHERE country = 'Shanghai_Shenzhen' AND month_start_date = DATE '2025-10-01'
  AND monthly_change_pct IS NOT NULL
QUALIFY rank <= 10
