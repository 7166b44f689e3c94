-- uses: series_files, csv_tree_scan
SELECT path, tree, country, ticker, count(date) AS good_rows, max(date) AS last_date,
       coalesce(last_date = DATE '2025-10-31', false) AS is_fresh
FROM series_files LEFT JOIN csv_tree_scan USING (tree, country, ticker)
GROUP BY path, tree, country, ticker
