-- uses: latest_bars
WITH moves AS (
    SELECT ticker, date, close,
           ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY date)) AS log_return
    FROM latest_bars WHERE close > 0
), usual AS (
    SELECT ticker, median(log_return) AS centre, mad(log_return) AS spread
    FROM moves GROUP BY ticker HAVING count(log_return) >= 20 AND spread > 0
)
SELECT moves.*, (log_return - centre) / (1.4826 * spread) AS score
FROM moves JOIN usual USING (ticker) WHERE abs(score) > 6
