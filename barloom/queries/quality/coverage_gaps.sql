-- uses: active_tickers, file_contents
WITH wanted AS (
    SELECT country, replace(ticker, '.', '_') AS file_stem, min(ticker) AS ticker
    FROM active_tickers WHERE ticker <> '' GROUP BY 1, 2
), files AS (
    SELECT country, replace(ticker, '.', '_') AS file_stem, max(last_date) AS last_date
    FROM file_contents WHERE tree = 'new_csv' GROUP BY 1, 2
)
SELECT country, file_stem, ticker, last_date,
       CASE WHEN ticker IS NULL THEN 'unlisted' WHEN files.country IS NULL THEN 'missing'
            WHEN last_date = DATE '2025-10-31' THEN 'fresh' ELSE 'stale' END AS status
FROM wanted FULL JOIN files USING (country, file_stem)
