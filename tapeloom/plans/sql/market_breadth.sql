-- uses: ema_trend, returns_volatility, rsi_signals
SELECT *, (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line
FROM (
    SELECT trade_date, count(*) AS symbol_count, count(*) FILTER (daily_return > 0) AS advancers,
           count(*) FILTER (daily_return < 0) AS decliners, count(*) FILTER (close_price > ema20 + 1e-6) AS above_ema,
           count(*) FILTER (rsi_flag = 1) AS overbought, count(*) FILTER (rsi_flag = -1) AS oversold
    FROM ema_trend JOIN returns_volatility USING (symbol, trade_date) JOIN rsi_signals USING (symbol, trade_date)
    GROUP BY trade_date
)
