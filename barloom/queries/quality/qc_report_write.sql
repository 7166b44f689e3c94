-- uses: markets, series_presence, all_differences
WITH series AS (
    SELECT exempt, m.country, new_lines, old_lines, count(kind) AS differences
    FROM (SELECT country, unnest([DATE '2025-09-30', DATE '2025-10-31']) AS exempt FROM markets) m
    LEFT JOIN series_presence p ON p.country = m.country
    LEFT JOIN all_differences d ON d.country = p.country AND d.ticker = p.ticker AND date <> exempt
    GROUP BY exempt, m.country, p.ticker, new_lines, old_lines
)
SELECT strftime(exempt, '%Y.%m') AS report_month, country,
       count(*) FILTER (old_lines = 0) AS new_only, count(*) FILTER (new_lines = 0) AS old_only,
       count(*) FILTER (new_lines > 0 AND old_lines > 0) AS compared,
       count(*) FILTER (differences > 0) AS flagged, sum(differences)::BIGINT AS diff_rows
FROM series GROUP BY ALL
