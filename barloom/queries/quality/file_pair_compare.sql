-- uses: series_files, csv_tree_scan
WITH pairs AS (
    SELECT n.path AS new_path, o.path AS old_path
    FROM series_files n JOIN series_files o ON replace(n.ticker, '.', '_') = replace(o.ticker, '.', '_')
    WHERE n.tree = 'new_csv' AND o.tree = 'csv'
      AND (n.path <> 'new_' || o.path OR o.path = 'csv/Snp500_Ru1000/^QZX.csv')
), file_lines AS (
    SELECT path, line_no, date, open, high, low, close
    FROM csv_tree_scan JOIN series_files USING (tree, country, ticker)
)
SELECT new_path, old_path, n.line_no, n.date,
       CASE WHEN o.line_no IS NULL THEN 'added' WHEN n.close - o.close IS NULL THEN 'null_close'
            WHEN abs(n.close - o.close) >= 0.01::DOUBLE THEN 'changed' END AS kind,
       n.open AS new_open, n.high AS new_high, n.low AS new_low, n.close AS new_close,
       o.open AS old_open, o.high AS old_high, o.low AS old_low, o.close AS old_close
FROM pairs JOIN file_lines n ON n.path = new_path
LEFT JOIN file_lines o ON o.path = old_path AND o.date = n.date
WHERE n.date <> DATE '2025-10-31'
WINDOW line AS (PARTITION BY new_path, old_path, n.line_no)
QUALIFY kind IS NOT NULL AND o.line_no IS NOT DISTINCT FROM min(o.line_no) OVER line
    AND NOT bool_or(o.line_no IS NOT NULL AND [n.open, n.high, n.low, n.close]
                    IS NOT DISTINCT FROM [o.open, o.high, o.low, o.close]) OVER line
