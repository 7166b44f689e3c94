-- uses: payload_month_ends, payload_status
SELECT * FROM payload_month_ends
WHERE payload_id IN (SELECT max(payload_id)
                     FROM chart_payloads JOIN payload_status USING (payload_id, ticker)
                     WHERE status = 'ok' GROUP BY country, ticker)
