-- uses: listed_tickers, final_replies
SELECT ticker, mode,
       CASE WHEN step IS NULL THEN 'failed' WHEN bar_count < 2 THEN 'too_short' ELSE 'ok' END AS status,
       source, coalesce(step, steps)::INT AS attempts, bar_count
FROM (SELECT ticker, unnest(['primary', 'fallback', 'both']) AS mode, unnest([3, 1, 6]) AS steps
      FROM listed_tickers)
LEFT JOIN final_replies USING (ticker, mode)
