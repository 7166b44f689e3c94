-- uses: resolve_symbols, final_replies, reply_month_ends
SELECT ticker, date, country, source, open, high, low, close, adj_close, volume
FROM resolve_symbols JOIN final_replies USING (ticker) JOIN reply_month_ends USING (source, reply_id)
WHERE status = 'active' AND mode = 'both' AND bar_count >= 2
