-- uses: markets
WITH failing AS (
    SELECT country, ticker FROM provider_calls JOIN markets USING (country)
    GROUP BY ALL HAVING arg_max(error IS NOT NULL, call_id)
)
SELECT country, 1::BIGINT AS line_no, country AS line FROM markets
UNION ALL
SELECT country, 2, '下载失败数量: ' || count(ticker)
FROM markets LEFT JOIN failing USING (country) GROUP BY country
UNION ALL
SELECT country, 2 + row_number() OVER (PARTITION BY country ORDER BY ticker), ticker FROM failing
