-- uses: latest_bars
SELECT ticker, date_trunc('month', date)::DATE AS month_start_date,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS trading_days
FROM latest_bars GROUP BY ALL
