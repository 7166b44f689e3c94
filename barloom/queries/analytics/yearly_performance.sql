-- uses: monthly_change
WITH by_year AS (
    SELECT ticker, year(month_start_date)::INT AS year, count(*) AS months,
           arg_max(monthly_close, month_start_date) AS year_close,
           max(100 * (peak - monthly_close) / peak) AS max_drawdown_pct
    FROM (SELECT *, max(monthly_close) OVER (PARTITION BY ticker ORDER BY month_start_date) AS peak
          FROM monthly_change WHERE monthly_close > 0)
    GROUP BY ALL
)
SELECT ticker, year, months, year_close,
       100 * (year_close / lag(year_close) OVER (PARTITION BY ticker ORDER BY year) - 1) AS change_pct,
       max_drawdown_pct
FROM by_year
