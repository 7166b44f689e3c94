SELECT ticker, date, country, open, high, low, close, adj_close, volume
FROM stock_data QUALIFY date = max(date) OVER (PARTITION BY ticker, last_day(date))
