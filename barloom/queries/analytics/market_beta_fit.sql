-- uses: monthly_change
SELECT ticker, count(*) AS months, regr_slope(y, x) AS beta, regr_intercept(y, x) AS alpha,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM (SELECT ticker, monthly_change_pct AS y,
             median(monthly_change_pct) OVER (PARTITION BY country, month_start_date) AS x
      FROM monthly_change WHERE monthly_change_pct IS NOT NULL)
GROUP BY ticker HAVING count(*) >= 12 AND count(DISTINCT round(x, 6)) > 1
