-- uses: bars, numbered_closes
WITH RECURSIVE walk AS (
    SELECT symbol, trade_date, n, close_price AS average FROM numbered_closes WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.trade_date, b.n, (1 - 2 / 21) * w.average + 2 / 21 * b.close_price
    FROM walk w JOIN numbered_closes b ON b.symbol = w.symbol AND b.n = w.n + 1
)
SELECT symbol, trade_date, close_price, CASE WHEN n >= 20 THEN average END AS ema20
FROM bars LEFT JOIN walk USING (symbol, trade_date)
