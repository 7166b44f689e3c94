-- uses: csv_file_manifest, snapshot_union
WITH runs AS (
    SELECT * FROM (VALUES (1, 'csv'), (2, 'new_csv'), (3, NULL)) r(run_no, takes_in)
), taken AS (
    SELECT run_no, count(path) AS files_loaded, coalesce(sum(good_rows), 0)::BIGINT AS rows_submitted
    FROM runs LEFT JOIN csv_file_manifest ON status = 'loaded' AND split_part(path, '/', 1) = takes_in
    GROUP BY run_no
), stored AS (
    SELECT * FROM (SELECT *, unnest(if(tree = 'csv', [1, 2, 3], [2, 3])) AS run_no FROM snapshot_union)
    QUALIFY load_order = max(load_order) OVER (PARTITION BY run_no, ticker, date)
)
SELECT run_no, files_loaded, rows_submitted, count(date) AS table_rows,
       count(date) - count(close) AS null_closes
FROM taken LEFT JOIN stored USING (run_no) GROUP BY ALL
