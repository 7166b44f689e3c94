-- uses: active_tickers
WITH failing AS (
    SELECT DISTINCT country, ticker,
           date_trunc('month', try_strptime(logged_on::VARCHAR, '%Y%m%d'))::DATE AS failed_in
    FROM faillist_history WHERE ticker IS NOT NULL AND logged_on BETWEEN 10000000 AND 99999999
), streaks AS (
    SELECT country, ticker, count(*) AS length, min(failed_in) AS started
    FROM (SELECT *, 12 * year(failed_in) + month(failed_in)
                    - row_number() OVER (PARTITION BY country, ticker ORDER BY failed_in) AS streak
          FROM failing WHERE failed_in IS NOT NULL)
    GROUP BY country, ticker, streak
)
SELECT country, ticker, sum(length)::BIGINT AS months_failed, max(length) AS longest_streak,
       last(started ORDER BY length, started) AS streak_start,
       count(a.ticker) > 0 AS still_active
FROM streaks LEFT JOIN active_tickers a USING (country, ticker)
GROUP BY country, ticker HAVING max(length) >= 3
