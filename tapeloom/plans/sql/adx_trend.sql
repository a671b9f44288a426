-- uses: bars, numbered_ranges
WITH RECURSIVE moves AS (
    SELECT symbol, trade_date, n, h - h1 AS up, l1 - l AS down,
           CASE WHEN up > down AND up > 0 THEN up ELSE 0 END AS plus,
           CASE WHEN down > up AND down > 0 THEN down ELSE 0 END AS minus
    FROM numbered_ranges
), totals AS (
    SELECT symbol, max(n) AS n, sum(plus) AS p, sum(minus) AS m FROM moves WHERE n <= 14
    GROUP BY symbol HAVING count(*) = 15
    UNION ALL
    SELECT b.symbol, b.n, t.p * 13 / 14 + b.plus, t.m * 13 / 14 + b.minus
    FROM totals t JOIN moves b ON b.symbol = t.symbol AND b.n = t.n + 1
), imbalances AS (
    SELECT symbol, n, coalesce(100 * abs(p - m) / nullif(p + m, 0), 0) AS dx FROM totals
), walk AS (
    SELECT symbol, max(n) AS n, avg(dx) AS smoothed FROM imbalances WHERE n <= 27 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT b.symbol, b.n, (13 * w.smoothed + b.dx) / 14
    FROM walk w JOIN imbalances b ON b.symbol = w.symbol AND b.n = w.n + 1
), indexed AS (
    SELECT symbol, trade_date, CASE WHEN n < 27 THEN 0 ELSE smoothed END AS adx
    FROM bars LEFT JOIN moves USING (symbol, trade_date) LEFT JOIN walk USING (symbol, n)
)
SELECT symbol, trade_date, adx, adx - lag(adx) OVER w AS adx_change,
       CASE WHEN count(adx) OVER five = 5 THEN avg(adx) OVER five END AS rolling_adx_5
FROM indexed
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
       five AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING)
