-- uses: latest_bars, bar_validation, trading_day_gaps, chart_json_to_bars
WITH gap_days AS (
    SELECT DISTINCT ticker, date
    FROM trading_day_gaps JOIN (SELECT DISTINCT country, date FROM daily_bars) USING (country)
    WHERE date BETWEEN gap_start AND gap_end
), needed AS (
    SELECT ticker, date, reason FROM bar_validation SEMI JOIN latest_bars USING (bar_id)
    UNION ALL
    SELECT ticker, date, 'gap' FROM gap_days ANTI JOIN daily_bars USING (ticker, date)
), offers AS (
    SELECT * FROM chart_json_to_bars
    WHERE close IS NOT NULL
      AND (least(open, high, low, close) <= 0 OR high < low OR greatest(open, close) - high >= 0.01
           OR low - least(open, close) >= 0.01 OR volume < 0) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY payload_id DESC, position DESC) = 1
)
SELECT ticker, date, reason, payload_id IS NOT NULL AS filled, payload_id,
       open, high, low, close, adj_close, volume
FROM needed LEFT JOIN offers USING (ticker, date)
