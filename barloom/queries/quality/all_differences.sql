-- uses: unmatched_lines, first_lines
SELECT country, ticker, n.line_no, date,
       CASE WHEN o.line_no IS NULL THEN 'added'
            WHEN n.close IS NULL OR o.close IS NULL THEN 'null_close'
            WHEN abs(n.close - o.close) >= 0.01::DOUBLE THEN 'changed' END AS kind,
       n.open AS new_open, n.high AS new_high, n.low AS new_low, n.close AS new_close,
       o.open AS old_open, o.high AS old_high, o.low AS old_low, o.close AS old_close
FROM unmatched_lines n
LEFT JOIN (SELECT * FROM first_lines WHERE snapshot = 'old') o USING (country, ticker, date)
WHERE kind IS NOT NULL
