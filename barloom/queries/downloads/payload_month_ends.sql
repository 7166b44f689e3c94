-- uses: chart_json_to_bars
SELECT country, ticker, last_day(b.date) AS date, open, high, low, close, adj_close, volume, payload_id
FROM chart_json_to_bars b WHERE close IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY payload_id, last_day(b.date))
