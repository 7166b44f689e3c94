-- uses: payload_status
SELECT ticker, 'primary' AS source, row_number() OVER (PARTITION BY ticker ORDER BY call_id) AS attempt,
       call_id AS reply_id, error IS NULL AS answered,
       (SELECT count(DISTINCT bar_id) FROM daily_bars b WHERE b.call_id = c.call_id) AS bar_count
FROM provider_calls c
UNION ALL
SELECT ticker, 'fallback', row_number() OVER (PARTITION BY ticker ORDER BY payload_id),
       payload_id, status = 'ok', bar_count
FROM payload_status
