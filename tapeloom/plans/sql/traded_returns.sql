-- The returns between each symbol's bars with a positive close.
-- uses: bars
SELECT symbol, trade_date, close_price,
       close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
FROM bars
WHERE close_price > 0
QUALIFY daily_return IS NOT NULL
