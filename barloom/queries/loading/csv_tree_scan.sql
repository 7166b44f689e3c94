-- uses: series_files
WITH data_lines AS (
    SELECT tree, country, ticker, header, generate_subscripts(lines[2:], 1)::INT AS line_no,
           string_split(unnest(lines[2:]), ',') AS cells
    FROM series_files
), typed AS (
    SELECT tree, country, ticker, line_no,
           try_strptime(replace(regexp_extract(cells[list_position(header, 'Date')],
                                               '^(\d{4}-\d\d-\d\d|\d{8})( |$)', 1), '-', ''),
                        '%Y%m%d')::DATE AS date,
           list_transform(['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'], lambda title:
               nullif(nullif(try_cast(regexp_extract(cells[list_position(header, title)],
                                                     '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE),
                             'inf'), '-inf')) AS numbers
    FROM data_lines WHERE len(cells) = len(header)
)
SELECT tree, country, ticker, line_no, date, numbers[1] AS open, numbers[2] AS high, numbers[3] AS low,
       numbers[4] AS close, numbers[5] AS adj_close, try_cast(trunc(numbers[6]) AS BIGINT) AS volume
FROM typed WHERE date IS NOT NULL
