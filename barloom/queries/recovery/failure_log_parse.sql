WITH raw_lines AS (
    SELECT ledger_id, generate_subscripts(string_split(content, chr(10)), 1) AS place,
           unnest(string_split(content, chr(10))) AS raw
    FROM failure_ledgers
), cleaned AS (
    SELECT ledger_id, place,
           trim(regexp_replace(raw, ' (download failed|is blank|is not comparable|data odd)\.'
                                    || '|retry over \d time\.', '', 'g'),
                ' ' || chr(9) || chr(13)) AS line
    FROM raw_lines
), lines AS (
    SELECT ledger_id, line, row_number() OVER in_order AS n, lead(line) OVER in_order AS next_line,
           regexp_extract(line, '^(Shanghai_Shenzhen|Snp500_Ru1000|TSX)($|下载失败数量:|失败下载数量:)', 1)
               AS country
    FROM cleaned WHERE line <> ''
    WINDOW in_order AS (PARTITION BY ledger_id ORDER BY place)
), sections AS (
    SELECT ledger_id, country, n + (line = country)::INT AS label_n,
           lead(n) OVER (PARTITION BY ledger_id ORDER BY n) AS next_section,
           try_cast(regexp_extract(if(line = country, next_line, line[len(country) + 1:]),
                                   '^(?:下载失败数量|失败下载数量):[ \t\r]*(\d+)$', 1) AS DOUBLE) AS stated
    FROM lines WHERE country <> ''
)
SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY n)::INT AS entry_no,
       s.country, line AS ticker
FROM sections s JOIN lines USING (ledger_id)
WHERE n > label_n AND n <= label_n + stated AND (next_section IS NULL OR n < next_section)
