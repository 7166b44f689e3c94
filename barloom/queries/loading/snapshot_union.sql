-- uses: csv_tree_scan, markets
SELECT s.*, (if(tree = 'csv', 1, 2)::BIGINT << 48) + (market_no::BIGINT << 32) + line_no AS load_order
FROM csv_tree_scan s JOIN markets USING (country)
