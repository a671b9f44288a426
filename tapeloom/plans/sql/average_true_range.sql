-- uses: bars, numbered_ranges
WITH RECURSIVE ranges AS (
    SELECT symbol, trade_date, n, greatest(h - l, abs(h - c1), abs(l - c1)) AS true_range FROM numbered_ranges
), walk AS (
    SELECT symbol, max(n) AS n, avg(true_range) AS atr FROM ranges WHERE n <= 13 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT r.symbol, r.n, (13 * w.atr + r.true_range) / 14
    FROM walk w JOIN ranges r ON r.symbol = w.symbol AND r.n = w.n + 1
)
SELECT symbol, trade_date, true_range, CASE WHEN n < 13 THEN 0 ELSE atr END AS atr
FROM bars LEFT JOIN ranges USING (symbol, trade_date) LEFT JOIN walk USING (symbol, n)
