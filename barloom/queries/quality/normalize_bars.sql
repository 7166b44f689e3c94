SELECT snapshot, country, ticker, line_no,
       try_strptime(replace(regexp_extract(date_text, '^(\d{4}-\d\d-\d\d|\d{8})( |$)', 1), '-', ''),
                    '%Y%m%d')::DATE AS date,
       nullif(nullif(try_cast(regexp_extract(COLUMNS('^(open|high|low|close)$'),
                                             '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE),
                     'inf'), '-inf')
FROM snapshot_rows
