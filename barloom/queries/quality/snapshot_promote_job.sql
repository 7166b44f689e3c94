-- uses: snapshot_compare_job, file_contents
WITH decided AS (
    SELECT country, ticker,
           CASE WHEN verdict = 'old_only' THEN 'not_downloaded' WHEN NOT n.is_fresh THEN 'stale'
                WHEN verdict = 'flagged' AND o.good_rows > 0 THEN 'flagged'
                ELSE 'promoted' END AS decision,
           if(decision = 'promoted', 'new_csv', 'csv') AS tree
    FROM snapshot_compare_job
    LEFT JOIN (FROM file_contents WHERE tree = 'new_csv') n USING (country, ticker)
    LEFT JOIN (FROM file_contents WHERE tree = 'csv') o USING (country, ticker)
)
SELECT country, ticker, decision, f.tree AS source_tree, coalesce(good_rows, 0) AS rows_stored,
       last_date
FROM decided LEFT JOIN file_contents f USING (country, ticker, tree)
