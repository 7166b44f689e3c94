-- uses: listed_tickers, master_union, markets
SELECT ticker,
       CASE WHEN row_no IS NULL THEN 'unknown' WHEN active THEN 'active' ELSE 'inactive' END AS status,
       country, row_no
FROM listed_tickers LEFT JOIN master_union USING (ticker) LEFT JOIN markets USING (country)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY market_no, row_no) = 1
