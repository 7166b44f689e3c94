SELECT ticker, date, arg_min(close, bar_id) AS first_close, arg_max(close, bar_id) AS latest_close,
       min(close) AS min_close, max(close) AS max_close
FROM daily_bars WHERE isfinite(close) GROUP BY ticker, date HAVING max_close - min_close >= 0.01::DOUBLE
