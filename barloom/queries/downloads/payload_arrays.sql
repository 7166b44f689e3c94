-- Unlike the query, this doesn't check the types of fields; the unit tests cover those.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           doc -> '$.chart.result[0].indicators' AS indicators
    FROM chart_payloads
)
SELECT payload_id, ticker, country, http_status, doc,
       try_cast(doc -> '$.chart.result[0].timestamp' AS BIGINT[]) AS seconds,
       try_cast(indicators -> '$.quote[0].open' AS DOUBLE[]) AS opens,
       try_cast(indicators -> '$.quote[0].high' AS DOUBLE[]) AS highs,
       try_cast(indicators -> '$.quote[0].low' AS DOUBLE[]) AS lows,
       try_cast(indicators -> '$.quote[0].close' AS DOUBLE[]) AS closes,
       try_cast(indicators -> '$.quote[0].volume' AS BIGINT[]) AS volumes,
       try_cast(indicators -> '$.adjclose[0].adjclose' AS DOUBLE[]) AS adj_closes
FROM documents
