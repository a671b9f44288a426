-- uses: bars, numbered_ranges
WITH RECURSIVE walk AS (
    SELECT symbol, n, c AS stop, true AS rising, h1 AS extreme, 0.02e0 AS factor FROM numbered_ranges WHERE n = 1
    UNION ALL
    SELECT symbol, n,
           CASE WHEN turns THEN extreme
                WHEN rising THEN CASE WHEN l2 < s THEN l2 WHEN l1 < s THEN l1 ELSE s END
                ELSE CASE WHEN h2 > s THEN h2 WHEN h1 > s THEN h1 ELSE s END END,
           rising <> turns,
           CASE WHEN NOT (turns OR extends) THEN extreme WHEN rising <> turns THEN h ELSE l END,
           CASE WHEN turns THEN 0.02e0 WHEN extends THEN least(factor + 0.02e0, 0.2e0) ELSE factor END
    FROM (
        SELECT b.*, w.rising, w.extreme, w.factor, w.stop + w.factor * (w.extreme - w.stop) AS s,
               CASE WHEN w.rising THEN b.l < s ELSE b.h > s END AS turns,
               CASE WHEN w.rising THEN b.h > w.extreme ELSE b.l < w.extreme END AS extends
        FROM walk w JOIN numbered_ranges b ON b.symbol = w.symbol AND b.n = w.n + 1
    )
), stops AS (
    SELECT symbol, trade_date, CASE WHEN n = 0 THEN c ELSE stop END AS sar, close_price - sar AS sar_diff
    FROM bars LEFT JOIN numbered_ranges USING (symbol, trade_date) LEFT JOIN walk USING (symbol, n)
)
SELECT *, CASE WHEN count(sar_diff) OVER five = 5 THEN avg(sar_diff) OVER five END AS rolling_sar_5
FROM stops
WINDOW five AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING)
