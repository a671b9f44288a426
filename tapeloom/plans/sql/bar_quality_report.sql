SELECT symbol, count(*) AS row_count, count(*) - count(trade_date) AS undated_rows,
       count(trade_date) - count(DISTINCT trade_date) AS surplus_rows,
       count(*) FILTER (o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL) AS missing_price_rows,
       count(*) FILTER (o <= 0 OR h <= 0 OR l <= 0 OR c <= 0) AS nonpositive_rows,
       count(*) FILTER (h < l OR o > h OR o < l OR c > h OR c < l) AS inconsistent_rows,
       count(*) FILTER (volume IS NULL OR volume = 0) AS no_volume_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM (
    SELECT *, if(isfinite(open_price), open_price, NULL) AS o, if(isfinite(high_price), high_price, NULL) AS h,
           if(isfinite(low_price), low_price, NULL) AS l, if(isfinite(close_price), close_price, NULL) AS c
    FROM bar_history
)
GROUP BY symbol
