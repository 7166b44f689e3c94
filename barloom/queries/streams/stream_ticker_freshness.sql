SELECT *, (max(last_date) OVER (PARTITION BY country) - last_date)::INT AS days_behind
FROM (SELECT country, ticker, max(date) FILTER (isfinite(close)) AS last_date,
             max(fetched_at) AS last_fetched_at
      FROM daily_bars GROUP BY ALL)
