-- uses: bars
SELECT symbol, trade_date,
       CASE WHEN count(close_price) OVER five = 5 THEN avg(close_price) OVER five END AS rolling_mean_5,
       CASE WHEN count(close_price) OVER five = 5 THEN stddev_samp(close_price) OVER five END AS rolling_std_5,
       close_price - lag(close_price, 5) OVER w AS momentum_5,
       lag(close_price, 1) OVER w AS lag_1d, lag(close_price, 3) OVER w AS lag_3d,
       lag(close_price, 5) OVER w AS lag_5d, lag(close_price, 10) OVER w AS lag_10d
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
       five AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING)
