-- uses: snapshot_diff
SELECT country, ticker, count(*) AS diff_rows FROM snapshot_diff GROUP BY ALL
