WITH calendar AS (
    SELECT DISTINCT country, date, dense_rank() OVER (PARTITION BY country ORDER BY date) AS day_no
    FROM daily_bars
), lacking AS (
    SELECT country, ticker, date,
           day_no - row_number() OVER (PARTITION BY country, ticker ORDER BY date) AS gap
    FROM (SELECT country, ticker, min(date) AS first_date, max(date) AS last_date
          FROM daily_bars GROUP BY ALL)
    JOIN calendar USING (country) ANTI JOIN daily_bars USING (country, ticker, date)
    WHERE date BETWEEN first_date AND last_date
)
SELECT country, ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM lacking GROUP BY country, ticker, gap
