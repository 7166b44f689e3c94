-- uses: payload_status, payload_ingest_job
WITH tallies AS (
    SELECT country, ticker, count(*) FILTER (status = 'ok') AS accepted,
           count(*) FILTER (status <> 'ok') AS rejected, max(payload_id) FILTER (status = 'ok') AS newest
    FROM chart_payloads JOIN payload_status USING (payload_id, ticker) GROUP BY ALL
)
SELECT country, ticker, accepted, rejected, newest AS payload_id, count(date) AS months_stored,
       max(date) AS last_month_end, arg_max(close, date) AS last_close
FROM tallies LEFT JOIN payload_ingest_job USING (country, ticker) GROUP BY ALL
