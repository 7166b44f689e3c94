-- uses: retry_failed_job, markets
SELECT country, round_no,
       count(ticker) FILTER (NOT (j.recovered AND rounds_used < round_no)) AS failing_before,
       count(ticker) FILTER (rounds_used >= round_no) AS attempted,
       count(ticker) FILTER (j.recovered AND rounds_used = round_no) AS recovered,
       count(ticker) FILTER (NOT (j.recovered AND rounds_used <= round_no)) AS failing_after
FROM (SELECT country, unnest([1, 2, 3, 4, 5]) AS round_no FROM markets)
LEFT JOIN retry_failed_job j USING (country)
GROUP BY country, round_no
