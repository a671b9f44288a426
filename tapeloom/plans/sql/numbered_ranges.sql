-- The bars that have a high, a low and a close, numbered from 0, with the prices before them.
-- uses: bars
SELECT symbol, trade_date, high_price AS h, low_price AS l, close_price AS c, row_number() OVER w - 1 AS n,
       lag(high_price) OVER w AS h1, lag(low_price) OVER w AS l1, lag(close_price) OVER w AS c1,
       lag(high_price, 2) OVER w AS h2, lag(low_price, 2) OVER w AS l2
FROM bars
WHERE high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
