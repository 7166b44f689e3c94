-- uses: monthly_change
SELECT * FROM monthly_change
