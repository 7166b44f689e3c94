-- uses: master_union
SELECT DISTINCT country, ticker FROM master_union WHERE active AND ticker IS NOT NULL
