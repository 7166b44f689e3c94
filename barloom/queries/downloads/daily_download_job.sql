-- uses: listed_tickers, recorded_attempts, distinct_bars
SELECT l.ticker, 'Snp500_Ru1000' AS country,
       CASE WHEN answered IS NOT TRUE THEN 'error' WHEN count(bar_id) < 2 THEN 'too_short'
            ELSE 'saved' END AS status,
       replace(l.ticker, '.', '_') AS file_stem,
       CASE WHEN status = 'saved' THEN count(bar_id) ELSE 0 END AS bars_written,
       CASE WHEN status = 'saved' THEN min(date) END AS first_date,
       CASE WHEN status = 'saved' THEN max(date) END AS last_date
FROM listed_tickers l
LEFT JOIN recorded_attempts a ON a.ticker = l.ticker AND source = 'primary' AND attempt = 1
LEFT JOIN distinct_bars ON call_id = reply_id AND date BETWEEN DATE '1970-01-01' AND DATE '2025-11-14'
GROUP BY l.ticker, answered
