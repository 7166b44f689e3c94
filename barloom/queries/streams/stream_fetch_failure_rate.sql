SELECT country, to_timestamp(floor(epoch(called_at) / 3600) * 3600) AS window_start, count(*) AS calls,
       count(error) AS failures, failures / calls AS failure_rate,
       10 * (calls - failures) < 9 * calls AS below_threshold
FROM provider_calls GROUP BY country, window_start
