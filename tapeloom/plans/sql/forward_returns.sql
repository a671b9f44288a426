-- The return from each bar to the one 1, 3, 5 and 10 bars later, where both closes are positive.
-- uses: bars
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n FROM bars)
SELECT b.symbol, b.trade_date, horizon, later.close_price / b.close_price - 1 AS outcome
FROM (SELECT *, unnest([1, 3, 5, 10]) AS horizon FROM numbered) b
JOIN numbered later ON later.symbol = b.symbol AND later.n = b.n + horizon
WHERE b.close_price > 0 AND later.close_price > 0
