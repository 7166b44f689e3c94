SELECT country, ticker, count(*) FILTER (snapshot = 'new') AS new_lines,
       count(*) FILTER (snapshot = 'old') AS old_lines
FROM snapshot_rows WHERE snapshot IN ('new', 'old') GROUP BY ALL
