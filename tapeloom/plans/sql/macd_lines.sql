-- uses: bars, numbered_closes
WITH RECURSIVE walk AS (
    SELECT symbol, trade_date, n, close_price AS fast, close_price AS slow, 0e0 AS signal
    FROM numbered_closes WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.trade_date, b.n,
           (1 - 2 / 13) * w.fast + 2 / 13 * b.close_price AS next_fast,
           (1 - 2 / 27) * w.slow + 2 / 27 * b.close_price AS next_slow,
           CASE WHEN b.n <= 26 THEN next_fast - next_slow
                ELSE (1 - 2 / 10) * w.signal + 2 / 10 * (next_fast - next_slow) END
    FROM walk w JOIN numbered_closes b ON b.symbol = w.symbol AND b.n = w.n + 1
)
SELECT symbol, trade_date,
       CASE WHEN n >= 26 THEN fast - slow END AS macd,
       CASE WHEN n >= 34 THEN signal END AS macd_signal,
       macd - macd_signal AS macd_hist
FROM bars LEFT JOIN walk USING (symbol, trade_date)
