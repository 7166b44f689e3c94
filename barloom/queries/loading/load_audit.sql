-- uses: csv_file_manifest
SELECT count(*) AS files_loaded, coalesce(sum(good_rows), 0)::BIGINT AS rows_submitted
FROM csv_file_manifest WHERE status = 'loaded'
