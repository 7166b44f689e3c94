-- uses: latest_bars
SELECT ticker, date, country,
       try_cast(COLUMNS('^(open|high|low|close|adj_close)$')::VARCHAR AS DECIMAL(18, 6)), volume, bar_id
FROM latest_bars
UNION ALL BY NAME
SELECT * FROM stock_data ANTI JOIN latest_bars USING (ticker, date)
