-- uses: monthly_change
SELECT ticker, row_number() OVER (ORDER BY round(monthly_change_pct, 6) DESC, ticker) AS position,
       monthly_change_pct AS value, monthly_change_pct > 0 AS is_up,
       round(monthly_change_pct::DECIMAL(38, 6), 2) || '%' AS label
FROM monthly_change WHERE month_start_date = DATE '2025-10-01' AND monthly_change_pct IS NOT NULL
