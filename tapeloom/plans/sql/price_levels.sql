-- uses: bars
SELECT symbol, trade_date, p AS "pivot",
       2 * p - l AS r1, 2 * p - h AS s1, p + d AS r2, p - d AS s2, h + 2 * (p - l) AS r3, l - 2 * (h - p) AS s3,
       c + 0.236e0 * d AS fib_r1, c + 0.382e0 * d AS fib_r2, c + 0.618e0 * d AS fib_r3,
       c - 0.236e0 * d AS fib_s1, c - 0.382e0 * d AS fib_s2, c - 0.618e0 * d AS fib_s3,
       c + k / 12 AS cam_r1, c + k / 6 AS cam_r2, c + k / 4 AS cam_r3, c + k / 2 AS cam_r4,
       c - k / 12 AS cam_s1, c - k / 6 AS cam_s2, c - k / 4 AS cam_s3, c - k / 2 AS cam_s4
FROM (
    SELECT symbol, trade_date, high_price AS h, low_price AS l, close_price AS c,
           (h + l + c) / 3 AS p, h - l AS d, 1.1e0 * d AS k
    FROM bars
)
