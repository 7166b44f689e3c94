-- uses: stream_csv_load
SELECT * EXCLUDE (tree) FROM stream_csv_load
UNION ALL BY NAME
SELECT * FROM stock_data ANTI JOIN stream_csv_load USING (ticker, date)
