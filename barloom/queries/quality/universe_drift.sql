-- uses: series_presence
SELECT country, ticker, if(old_lines = 0, 'new_only', 'old_only') AS side,
       new_lines + old_lines AS line_count
FROM series_presence WHERE new_lines = 0 OR old_lines = 0
