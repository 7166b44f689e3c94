-- uses: normalize_bars
SELECT snapshot, country, ticker, line_no, close FROM normalize_bars WHERE close IS NOT NULL
