-- uses: monthly_change
SELECT country, month_start_date, side,
       row_number() OVER (PARTITION BY country, month_start_date, side
                          ORDER BY direction * round(monthly_change_pct, 6), ticker)::INT AS rank,
       ticker, monthly_change_pct
FROM (SELECT *, unnest(['best', 'worst']) AS side, unnest([-1, 1]) AS direction FROM monthly_change)
WHERE monthly_change_pct IS NOT NULL QUALIFY rank <= 10
