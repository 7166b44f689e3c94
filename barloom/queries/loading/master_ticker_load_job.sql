-- uses: csv_tree_scan, markets, ticker_file_keys
WITH stems AS (
    SELECT s.stem, list(DISTINCT k.ticker) FILTER (k.ticker IS NOT NULL) AS fits,
           CASE WHEN fits IS NULL THEN 'unlisted' WHEN len(fits) > 1 THEN 'ambiguous'
                WHEN fits[1] = s.stem THEN 'listed' ELSE 'renamed' END AS name_status
    FROM (SELECT DISTINCT ticker AS stem FROM csv_tree_scan) s
    LEFT JOIN ticker_file_keys k ON s.stem IN (k.ticker, k.file_stem)
    GROUP BY s.stem
), winners AS (
    SELECT if(name_status = 'renamed', fits[1], stem) AS name, date, country,
           try_cast(COLUMNS('^(open|high|low|close|adj_close)$')::VARCHAR AS DECIMAL(18, 6)),
           volume, stem AS source_stem, name_status
    FROM csv_tree_scan JOIN markets USING (country) JOIN stems ON ticker = stem
    QUALIFY row_number() OVER (
        PARTITION BY name, date
        ORDER BY tree DESC, market_no DESC, name_status = 'renamed', line_no DESC) = 1
)
SELECT * RENAME (name AS ticker) FROM winners
UNION ALL BY NAME
SELECT * FROM stock_data s ANTI JOIN winners w ON w.name = s.ticker AND w.date = s.date
