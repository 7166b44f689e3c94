-- uses: normalize_bars
SELECT country, ticker, date, open, high, low, close
FROM normalize_bars WHERE date IS NOT NULL AND snapshot IN ('old', 'new')
QUALIFY snapshot = 'new' OR NOT bool_or(snapshot = 'new') OVER (PARTITION BY country, ticker)
