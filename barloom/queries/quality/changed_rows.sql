-- uses: unmatched_lines
SELECT * FROM unmatched_lines WHERE date <> DATE '2025-10-31'
