-- uses: normalize_bars, ticker_freshness
SELECT country, ticker, line_no, date, open, high, low, close
FROM normalize_bars JOIN ticker_freshness USING (country, ticker) WHERE snapshot = 'new' AND fresh
