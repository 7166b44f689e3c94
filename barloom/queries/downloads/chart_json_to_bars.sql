-- uses: payload_arrays, payload_status
SELECT payload_id, (place - 1)::INT AS position, country, ticker,
       DATE '1970-01-01' + floor(epoch_second / 86400)::INT AS date,
       open, high, low, close, adj_close, volume
FROM (SELECT payload_id, country, ticker, generate_subscripts(seconds, 1) AS place,
             unnest(seconds) AS epoch_second, unnest(opens) AS open, unnest(highs) AS high,
             unnest(lows) AS low, unnest(closes) AS close, unnest(adj_closes) AS adj_close,
             unnest(volumes) AS volume
      FROM payload_arrays JOIN payload_status USING (payload_id, ticker) WHERE status = 'ok')
WHERE epoch_second BETWEEN -62135596800 AND 253402300799
