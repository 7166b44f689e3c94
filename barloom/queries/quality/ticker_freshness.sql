-- uses: normalize_bars
SELECT country, ticker, max(date) AS last_date,
       coalesce(last_date = DATE '2025-10-31', false) AS fresh,
       (DATE '2025-10-31' - last_date)::INT AS days_behind
FROM normalize_bars WHERE snapshot = 'new' GROUP BY country, ticker
