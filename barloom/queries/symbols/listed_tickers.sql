SELECT DISTINCT ticker FROM ticker_list WHERE ticker IS NOT NULL
