-- uses: monthly_change
SELECT country, month_start_date, count(*) AS tickers,
       count(*) FILTER (monthly_change_pct > 0) AS rising,
       count(*) FILTER (monthly_change_pct < 0) AS falling,
       count(*) FILTER (monthly_change_pct = 0) AS flat,
       count(*) FILTER (monthly_change_pct IS NULL) AS unknown,
       median(monthly_change_pct) AS median_pct
FROM monthly_change GROUP BY ALL
