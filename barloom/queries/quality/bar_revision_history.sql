-- uses: distinct_bars
WITH marked AS (
    SELECT *, row_number() OVER in_order = 1 OR close IS DISTINCT FROM lag(close) OVER in_order AS is_new
    FROM distinct_bars WINDOW in_order AS (PARTITION BY ticker, date ORDER BY bar_id)
), versions AS (
    SELECT ticker, date, version_no, min(close) AS close, count(*) AS deliveries,
           arg_min(fetched_at, bar_id) AS valid_from
    FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY ticker, date ORDER BY bar_id)::INT AS version_no
          FROM marked)
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY ticker, date ORDER BY version_no) AS valid_to FROM versions
