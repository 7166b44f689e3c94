-- uses: failure_log_parse, payload_status, payload_month_ends
WITH entries AS (
    SELECT DISTINCT ledger_id, country, ticker, if(file_name = 'failed.txt', 5, 3) AS allowed
    FROM failure_log_parse JOIN failure_ledgers USING (ledger_id)
), replies AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY payload_id) AS n FROM payload_status
), ended AS (
    SELECT ledger_id, country, ticker, least(allowed, min(n) FILTER (status = 'ok'))::INT AS rounds_used
    FROM entries LEFT JOIN replies USING (ticker) GROUP BY ledger_id, country, ticker, allowed
)
SELECT ledger_id, country, e.ticker, coalesce(status = 'ok', false) AS recovered, rounds_used,
       coalesce(status, 'no_reply') AS last_status,
       (SELECT count(*) FROM payload_month_ends m WHERE m.payload_id = r.payload_id) AS months_written
FROM ended e LEFT JOIN replies r ON r.ticker = e.ticker AND n = rounds_used
