SELECT 'Snp500_Ru1000' AS country, ticker FROM ticker_list
