-- uses: numbered_closes, rsi_signals
SELECT symbol, trade_date, close_price, rsi,
       lag(label, 1, 'HOLD') OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_label, label
FROM numbered_closes JOIN rsi_signals USING (symbol, trade_date)
QUALIFY label <> previous_label
