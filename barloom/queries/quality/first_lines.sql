-- uses: normalize_bars
SELECT * FROM normalize_bars WHERE date IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY snapshot, country, ticker, date)
