-- uses: series_presence
SELECT * FROM series_presence WHERE new_lines > 0 AND old_lines > 0
