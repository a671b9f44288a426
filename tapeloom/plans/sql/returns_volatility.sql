-- uses: bars
SELECT symbol, trade_date, growth - 1 AS daily_return, CASE WHEN growth > 0 THEN ln(growth) END AS log_return,
       CASE WHEN count(growth) OVER five = 5 THEN stddev_samp(growth - 1) OVER five END AS volatility_5
FROM (
    SELECT *, close_price / nullif(lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date), 0) AS growth
    FROM bars
)
WINDOW five AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING)
