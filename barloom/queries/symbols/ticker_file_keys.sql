-- uses: master_union
SELECT country, ticker, file_stem,
       count(*) OVER (PARTITION BY country, file_stem) AS tickers_on_stem,
       tickers_on_stem > 1 AS collides
FROM (SELECT DISTINCT country, ticker, replace(ticker, '.', '_') AS file_stem
      FROM master_union WHERE ticker <> '')
