-- uses: bars, rsi_signals
WITH signals AS (
    SELECT symbol, trade_date, close_price, label
    FROM bars JOIN rsi_signals USING (symbol, trade_date) WHERE close_price > 0
)
SELECT b.symbol, b.trade_date AS entry_date, b.close_price AS entry_price, s.trade_date AS exit_date,
       s.close_price AS exit_price, exit_price / entry_price - 1 AS trip_return,
       (exit_date - entry_date)::INT AS days_held
FROM (FROM signals WHERE label = 'BUY') b
ASOF LEFT JOIN (FROM signals WHERE label = 'SELL') s ON s.symbol = b.symbol AND b.trade_date < s.trade_date
QUALIFY b.trade_date = min(b.trade_date) OVER (PARTITION BY b.symbol, s.trade_date)
