-- uses: failure_log_parse, master_union
SELECT ledger_id, entry_no, country, ticker, attr1, attr2
FROM failure_log_parse LEFT JOIN master_union USING (country, ticker)
QUALIFY row_number() OVER (PARTITION BY ledger_id, entry_no ORDER BY row_no) = 1
