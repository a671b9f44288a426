-- Every indicator of every bar.
-- uses: bars, ema_trend, macd_lines, rsi_signals, bollinger_bands, average_true_range, price_levels
-- uses: adx_trend, parabolic_sar, returns_volatility, rolling_close_stats
SELECT bars.*, ema20, macd, macd_signal, macd_hist, rsi, boll_upper, boll_lower, atr,
       price_levels.* EXCLUDE (symbol, trade_date),
       adx, adx_change, sar, sar_diff, rolling_adx_5, rolling_sar_5, daily_return, log_return,
       rolling_mean_5, rolling_std_5, momentum_5, volatility_5, lag_1d, lag_3d, lag_5d, lag_10d,
       rsi AS rsi_1, rsi_flag, meaning, market_mood, possible_action, label
FROM bars
JOIN ema_trend USING (symbol, trade_date)
JOIN macd_lines USING (symbol, trade_date)
JOIN rsi_signals USING (symbol, trade_date)
JOIN bollinger_bands USING (symbol, trade_date)
JOIN average_true_range USING (symbol, trade_date)
JOIN price_levels USING (symbol, trade_date)
JOIN adx_trend USING (symbol, trade_date)
JOIN parabolic_sar USING (symbol, trade_date)
JOIN returns_volatility USING (symbol, trade_date)
JOIN rolling_close_stats USING (symbol, trade_date)
