-- uses: monthly_change
SELECT 'multi_line' AS kind, ticker AS series, month_start_date::VARCHAR AS x, monthly_change_pct AS y
FROM monthly_change WHERE year(month_start_date) = 2025 AND monthly_change_pct IS NOT NULL
