-- uses: monthly_change
SELECT 'tickers_in_month' AS slice, ticker, date, close::DOUBLE AS close FROM stock_data
WHERE ticker IN ('ZQV', '00990001.SZ') AND year(date) = 2025 AND month(date) = 9
UNION ALL
SELECT 'market_in_year', ticker, date, close FROM stock_data WHERE country = 'TSX' AND year(date) = 2024
UNION ALL
SELECT 'month_of_any_year', ticker, month_start_date, monthly_close FROM monthly_change
WHERE country = 'Snp500_Ru1000' AND month(month_start_date) = 10
