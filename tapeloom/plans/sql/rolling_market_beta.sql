-- uses: traded_returns
SELECT symbol, trade_date,
       CASE WHEN stddev_samp(market) OVER w >= 1e-9 THEN regr_slope(daily_return, market) OVER w END AS beta,
       CASE WHEN least(stddev_samp(market) OVER w, stddev_samp(daily_return) OVER w) >= 1e-9
            THEN corr(daily_return, market) OVER w END AS correlation
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY trade_date) AS market FROM traded_returns)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 59 PRECEDING)
QUALIFY count(*) OVER w = 60
