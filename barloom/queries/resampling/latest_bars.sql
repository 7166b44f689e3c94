-- uses: distinct_bars
SELECT * FROM distinct_bars QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, date)
