-- uses: snapshot_union
SELECT ticker, date, country,
       try_cast(COLUMNS('^(open|high|low|close|adj_close)$')::VARCHAR AS DECIMAL(18, 6)), volume, tree
FROM snapshot_union
QUALIFY load_order = max(load_order) OVER (PARTITION BY ticker, date)
