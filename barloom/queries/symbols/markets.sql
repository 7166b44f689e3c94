SELECT * FROM (VALUES ('Shanghai_Shenzhen', 1), ('Snp500_Ru1000', 2), ('TSX', 3)) m(country, market_no)
