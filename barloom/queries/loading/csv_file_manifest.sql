-- uses: series_files, file_contents
SELECT path,
       CASE WHEN s.path IS NULL THEN 'ignored'
            WHEN list_contains(header, 'Date') IS NOT TRUE THEN 'failed'
            WHEN len(lines) = 1 THEN 'empty' ELSE 'loaded' END AS status,
       CASE WHEN status IN ('empty', 'loaded') THEN decoded_as END AS encoding,
       if(status = 'loaded', c.good_rows, 0) AS good_rows,
       if(status = 'loaded', len(lines) - 1 - c.good_rows, 0) AS bad_rows
FROM bar_files LEFT JOIN series_files s USING (path) LEFT JOIN file_contents c USING (path)
