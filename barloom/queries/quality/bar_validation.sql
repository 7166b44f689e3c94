-- uses: distinct_bars
SELECT bar_id, ticker, date,
       CASE WHEN close IS NULL THEN 'missing_close'
            WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
            WHEN high < low THEN 'high_below_low'
            WHEN open - high >= 0.01 OR close - high >= 0.01 OR low - open >= 0.01 OR low - close >= 0.01
                THEN 'outside_range'
            WHEN volume < 0 THEN 'negative_volume' END AS reason
FROM distinct_bars WHERE reason IS NOT NULL
