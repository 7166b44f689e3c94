-- uses: all_differences
SELECT * FROM all_differences WHERE date <> DATE '2025-10-31'
