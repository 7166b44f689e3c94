-- uses: snapshot_diff
SELECT *, count(*) OVER (PARTITION BY country, ticker) AS diff_rows
FROM snapshot_diff QUALIFY diff_rows >= 3
