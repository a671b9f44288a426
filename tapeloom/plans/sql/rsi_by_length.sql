-- The RSI of every close, for the lengths 7, 14, 21 and 28.
-- uses: numbered_closes
WITH RECURSIVE walk AS (
    SELECT symbol, trade_date, n, close_price, unnest([7, 14, 21, 28]) AS rsi_length, 0e0 AS gain, 0e0 AS loss
    FROM numbered_closes WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.trade_date, b.n, b.close_price, w.rsi_length,
           ((w.rsi_length - 1) * w.gain + greatest(b.close_price - w.close_price, 0)) / w.rsi_length,
           ((w.rsi_length - 1) * w.loss + greatest(w.close_price - b.close_price, 0)) / w.rsi_length
    FROM walk w JOIN numbered_closes b ON b.symbol = w.symbol AND b.n = w.n + 1
)
SELECT symbol, trade_date, rsi_length, CASE WHEN loss = 0 THEN 100 ELSE 100 - 100 / (1 + gain / loss) END AS rsi
FROM walk
WHERE n >= rsi_length
