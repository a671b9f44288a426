WITH seen AS (
    SELECT symbol FROM listings
    UNION ALL BY NAME SELECT symbol, trade_date AS bar_day FROM bar_history
    UNION ALL BY NAME SELECT symbol, trade_date AS option_day FROM option_legs
    UNION ALL BY NAME SELECT left(ticker, -3) AS symbol, article_id FROM headlines WHERE ends_with(ticker, '.NS')
)
SELECT symbol, bool_or(has_options IS NOT NULL) AS is_listed, coalesce(bool_or(has_options), false) AS has_options,
       count(DISTINCT bar_day) AS bar_days, count(DISTINCT option_day) AS option_days,
       count(DISTINCT article_id) AS article_count
FROM seen LEFT JOIN listings USING (symbol)
GROUP BY symbol
