-- uses: bars, rsi_by_length
SELECT symbol, trade_date, rsi,
       CASE WHEN rsi > 70 THEN 1 WHEN rsi < 30 THEN -1 ELSE 0 END AS rsi_flag,
       ['Oversold', 'Neutral', 'Overbought'][rsi_flag + 2] AS meaning,
       ['Too Many', 'Balanced', 'Too Many'][rsi_flag + 2] AS market_mood,
       ['Buy', 'No Signal', 'Sell'][rsi_flag + 2] AS possible_action,
       ['BUY', 'HOLD', 'SELL'][rsi_flag + 2] AS label
FROM bars LEFT JOIN (SELECT * FROM rsi_by_length WHERE rsi_length = 14) USING (symbol, trade_date)
