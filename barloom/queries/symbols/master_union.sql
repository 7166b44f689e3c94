-- uses: markets
SELECT row_no, country,
       CASE country WHEN 'Snp500_Ru1000' THEN cells[1] ELSE cells[2] END AS ticker,
       CASE country WHEN 'Snp500_Ru1000' THEN cells[2] WHEN 'TSX' THEN cells[3] ELSE cells[5] END AS attr1,
       CASE country WHEN 'Snp500_Ru1000' THEN cells[3] WHEN 'TSX' THEN cells[6] ELSE '' END AS attr2,
       coalesce(currently_use = 'yes', false) AS active
FROM symbol_master JOIN markets USING (country)
