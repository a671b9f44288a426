-- uses: bars, daily_symbol_sentiment
WITH bases AS (
    SELECT symbol, trade_date AS base_date, lead(close_price, 1) OVER w / close_price - 1 AS return_1,
           lead(close_price, 5) OVER w / close_price - 1 AS return_5
    FROM bars WHERE close_price > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT n.symbol, news_date, headline_count, mean_sentiment, base_date, return_1, return_5
FROM daily_symbol_sentiment n LEFT JOIN bases b ON b.symbol = n.symbol AND base_date BETWEEN news_date - 5 AND news_date
QUALIFY row_number() OVER (PARTITION BY n.symbol, news_date ORDER BY base_date DESC) = 1
