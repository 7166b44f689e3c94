-- uses: first_lines
SELECT country, ticker, count(*) AS matched_dates, avg(ratio) AS factor, max(date) AS last_matched_date
FROM (SELECT country, ticker, date, o.close / n.close AS ratio
      FROM first_lines o JOIN first_lines n USING (country, ticker, date)
      WHERE o.snapshot = 'old' AND n.snapshot = 'new' AND o.close > 0 AND n.close > 0)
GROUP BY country, ticker
HAVING count(*) >= 3 AND max(ratio) <= 1.01 * min(ratio) AND (min(ratio) > 1.05 OR max(ratio) < 0.95)
