-- The bars that have a close, numbered from 1.
-- uses: bars
SELECT symbol, trade_date, close_price, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
FROM bars
WHERE close_price IS NOT NULL
