-- uses: monthly_change
SELECT ticker, month_start_date,
       row_number() OVER (PARTITION BY ticker ORDER BY month_start_date DESC)::INT AS recency,
       monthly_change_pct
FROM monthly_change WHERE ticker IN (SELECT ticker FROM ticker_list) QUALIFY recency <= 3
