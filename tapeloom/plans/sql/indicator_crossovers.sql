-- uses: ema_trend, macd_lines, parabolic_sar, bollinger_bands
WITH gaps AS (
    SELECT symbol, trade_date, unnest(['macd', 'ema20', 'sar', 'boll_upper', 'boll_lower']) AS indicator_name,
           unnest([macd_hist, e.close_price - ema20, sar_diff, e.close_price - boll_upper,
               e.close_price - boll_lower]) AS gap
    FROM ema_trend e
    JOIN macd_lines USING (symbol, trade_date)
    JOIN parabolic_sar USING (symbol, trade_date)
    JOIN bollinger_bands USING (symbol, trade_date)
)
SELECT symbol, trade_date, indicator_name, if(gap > 0, 'up', 'down') AS direction,
       lag(trade_date) OVER w AS previous_date
FROM gaps
WHERE abs(gap) > 1e-6
WINDOW w AS (PARTITION BY symbol, indicator_name ORDER BY trade_date)
QUALIFY sign(gap) <> sign(lag(gap) OVER w)
