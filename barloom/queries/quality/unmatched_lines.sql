-- uses: normalize_bars, common_tickers
SELECT country, ticker, line_no, date, open, high, low, close
FROM normalize_bars n SEMI JOIN common_tickers USING (country, ticker)
WHERE snapshot = 'new' AND date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM normalize_bars o
    WHERE o.snapshot = 'old' AND o.country = n.country AND o.ticker = n.ticker AND o.date = n.date
      AND o.open IS NOT DISTINCT FROM n.open AND o.high IS NOT DISTINCT FROM n.high
      AND o.low IS NOT DISTINCT FROM n.low AND o.close IS NOT DISTINCT FROM n.close)
