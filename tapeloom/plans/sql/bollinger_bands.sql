-- uses: bars
SELECT symbol, trade_date, close_price, middle + 2 * spread AS boll_upper, middle - 2 * spread AS boll_lower
FROM (
    SELECT *, CASE WHEN count(close_price) OVER w = 20 THEN avg(close_price) OVER w END AS middle,
           stddev_pop(close_price) OVER w AS spread
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
)
