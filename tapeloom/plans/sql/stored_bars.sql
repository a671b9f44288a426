-- The stored history with one row per symbol and date, and with null for prices that are not finite.
SELECT symbol, trade_date,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       volume
FROM bar_history
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_id DESC) = 1
