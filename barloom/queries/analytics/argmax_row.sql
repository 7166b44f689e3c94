-- uses: monthly_change
(SELECT 'close' AS measure, ticker, date, close::DOUBLE AS value FROM stock_data
 WHERE close IS NOT NULL ORDER BY close DESC, ticker, date LIMIT 1)
UNION ALL
(SELECT 'monthly_change_pct', ticker, month_start_date, monthly_change_pct FROM monthly_change
 WHERE monthly_change_pct IS NOT NULL
 ORDER BY round(monthly_change_pct, 6) DESC, ticker, month_start_date LIMIT 1)
