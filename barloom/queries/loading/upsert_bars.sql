-- uses: stream_bar_upsert
SELECT m.* EXCLUDE (bar_id),
       CASE WHEN bar_id IS NULL THEN 'kept' WHEN s.ticker IS NULL THEN 'inserted' ELSE 'updated' END
           AS action
FROM stream_bar_upsert m LEFT JOIN stock_data s USING (ticker, date)
