-- uses: payload_status
WITH attempts AS (
    SELECT 'primary' AS source, country, ticker, called_at AS moment,
           trim(string_split(error, chr(10))[1], ' ' || chr(9) || chr(13)) AS cause
    FROM provider_calls
    UNION ALL
    SELECT 'fallback', country, ticker, fetched_at,
           if(status = 'http_error', coalesce('http_' || http_status, 'timeout'), nullif(status, 'ok'))
    FROM chart_payloads JOIN payload_status USING (payload_id, ticker)
), failed AS (
    SELECT *, date_trunc('hour', moment) AS hour,
           count(*) OVER (PARTITION BY source, country, cause, hour) AS in_hour,
           EXISTS (FROM attempts s
                   WHERE s.cause IS NULL AND s.ticker = f.ticker AND s.moment > f.moment) AS recovered
    FROM attempts f WHERE cause IS NOT NULL
)
SELECT source, country, cause, count(*) AS failures, count(DISTINCT ticker) AS tickers,
       count(DISTINCT ticker) FILTER (NOT recovered) AS tickers_unrecovered,
       first(hour ORDER BY in_hour DESC, hour) AS peak_hour, max(in_hour) AS peak_failures
FROM failed GROUP BY ALL
