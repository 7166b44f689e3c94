-- uses: listed_tickers, recorded_attempts
WITH steps AS (
    SELECT *, 'primary' AS mode, attempt AS step FROM recorded_attempts
    WHERE source = 'primary' AND attempt <= 3
    UNION ALL
    SELECT *, 'fallback', attempt FROM recorded_attempts WHERE source = 'fallback' AND attempt = 1
    UNION ALL
    SELECT *, 'both', 2 * attempt - (source = 'primary')::INT FROM recorded_attempts WHERE attempt <= 3
)
SELECT * FROM steps JOIN listed_tickers USING (ticker) WHERE answered
QUALIFY step = min(step) OVER (PARTITION BY ticker, mode)
