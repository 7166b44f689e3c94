-- uses: final_replies, distinct_bars
SELECT r.ticker, bar_id AS bar_no, date, open, high, low, close, adj_close, volume
FROM final_replies r JOIN distinct_bars ON call_id = reply_id
WHERE mode = 'primary' AND bar_count >= 2
