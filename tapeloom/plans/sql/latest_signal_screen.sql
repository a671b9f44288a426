-- uses: refresh_bar_features
SELECT symbol, trade_date, (DATE '2025-05-02' - trade_date)::INT AS age_days,
       close_price, rsi, label, adx, macd_hist, atr, sar_diff
FROM refresh_bar_features
WHERE trade_date <= DATE '2025-05-02'
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol) AND label <> 'HOLD'
