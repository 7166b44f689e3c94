-- uses: markets
SELECT country, count(*) FILTER (currently_use = 'yes') AS active,
       if(country = 'TSX', 220, active * 9 // 10) AS threshold
FROM markets LEFT JOIN symbol_master USING (country) GROUP BY country
