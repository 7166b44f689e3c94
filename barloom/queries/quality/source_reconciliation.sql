-- uses: latest_bars, chart_json_to_bars
WITH fallback AS (
    SELECT ticker, date, last(close ORDER BY payload_id, position) AS close
    FROM chart_json_to_bars GROUP BY ALL
)
SELECT ticker, count(*) AS days_compared, count(*) FILTER (gap >= 0.01::DOUBLE) AS days_differing,
       max(gap) AS max_abs_diff, min(date) FILTER (gap >= 0.01::DOUBLE) AS first_differing_date
FROM (SELECT ticker, date, abs(p.close - f.close) AS gap
      FROM latest_bars p JOIN fallback f USING (ticker, date))
WHERE gap IS NOT NULL GROUP BY ticker
