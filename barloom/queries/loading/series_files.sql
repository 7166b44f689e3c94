-- DuckDB has no GBK decoder. A file of well-formed GBK byte pairs is read with those bytes left
-- escaped, which changes no date, number or header that matters.
WITH files AS (
    SELECT path, string_split(path[:-5], '/') AS parts, try(decode(content)) AS as_utf8,
           CASE WHEN regexp_full_match(hex(content), '([0-7].|(8[1-9A-F]|[9A-E].|F[0-9A-E])'
                                                     || '([4-689A-E].|[7F][0-9A-E]))*')
                THEN replace(replace(content::VARCHAR, '\x0A', chr(10)), '\x0D', chr(13)) END AS as_gbk
    FROM bar_files
    WHERE regexp_full_match(path, '(csv|new_csv)/(Shanghai_Shenzhen|Snp500_Ru1000|TSX)/[^/]+\.csv')
), opened AS (
    SELECT path, parts[1] AS tree, parts[2] AS country, parts[3] AS ticker,
           if(as_utf8 IS NULL, 'gbk', 'utf-8') AS decoded_as,
           list_filter(string_split_regex(coalesce(regexp_replace(as_utf8, '^\x{FEFF}', ''), as_gbk), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM files
)
SELECT *, string_split(lines[1], ',') AS header FROM opened
