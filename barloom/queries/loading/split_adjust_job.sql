-- uses: latest_bars
WITH ratios AS (
    SELECT ticker, s.close::DOUBLE / f.close AS ratio, median(ratio) OVER (PARTITION BY ticker) AS m
    FROM stock_data s JOIN latest_bars f USING (ticker, date) WHERE s.close > 0 AND f.close > 0
), splits AS (
    SELECT ticker, m FROM ratios WHERE m > 1.05 OR m < 0.95 GROUP BY ALL
    HAVING count(*) >= 3 AND 2 * count_if(abs(ratio - m) <= 0.01 * m) > count(*)
)
SELECT ticker, date, country, coalesce(m, 1) AS factor,
       COLUMNS('^(open|high|low|close|adj_close)$')::DOUBLE / factor, volume
FROM stock_data ANTI JOIN daily_bars USING (ticker, date) LEFT JOIN splits USING (ticker)
