-- uses: active_tickers
SELECT country, ticker,
       epoch(TIMESTAMP '1970-02-01')::BIGINT AS period1,
       epoch(TIMESTAMP '2025-10-31 23:59:59')::BIGINT AS period2,
       'https://quotes.example.invalid/chart/' || replace(url_encode(ticker), '~', '%7E')
           || '?period1=' || period1 || '&period2=' || period2
           || '&interval=1d&events=div%2Csplits' AS url
FROM active_tickers WHERE ticker <> ''
