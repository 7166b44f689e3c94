-- uses: markets, file_contents
SELECT country, count(path) AS downloaded, count(path) FILTER (NOT is_fresh) AS stale,
       coalesce(sum(good_rows) FILTER (is_fresh), 0)::BIGINT AS rows_kept,
       coalesce(sum(good_rows) FILTER (NOT is_fresh), 0)::BIGINT AS rows_removed
FROM markets LEFT JOIN (SELECT * FROM file_contents WHERE tree = 'new_csv') USING (country)
GROUP BY country
