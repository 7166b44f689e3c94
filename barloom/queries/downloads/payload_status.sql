-- uses: payload_arrays
SELECT payload_id, ticker,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (doc -> '$.chart.error')::VARCHAR
                 NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') THEN 'api_error'
            WHEN coalesce(json_array_length(doc, '$.chart.result'), 0) = 0 THEN 'no_result'
            WHEN coalesce(len(seconds) * len(closes) * len(adj_closes), 0) = 0 THEN 'missing_data'
            WHEN (len(opens) = len(seconds) AND len(highs) = len(seconds) AND len(lows) = len(seconds)
                  AND len(closes) = len(seconds) AND len(volumes) = len(seconds)
                  AND len(adj_closes) = len(seconds)) IS NOT TRUE THEN 'unequal_lengths'
            WHEN len(seconds) = 1 THEN 'too_short'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN len(seconds) END AS bar_count
FROM payload_arrays
