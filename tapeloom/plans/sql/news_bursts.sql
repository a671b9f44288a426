-- uses: daily_symbol_sentiment
SELECT d.symbol, d.news_date, d.headline_count, coalesce(sum(p.headline_count), 0)::BIGINT AS prior_count,
       d.mean_sentiment
FROM daily_symbol_sentiment d
LEFT JOIN daily_symbol_sentiment p ON p.symbol = d.symbol AND p.news_date BETWEEN d.news_date - 14 AND d.news_date - 1
GROUP BY d.symbol, d.news_date, d.headline_count, d.mean_sentiment
HAVING d.headline_count >= 5 AND 14 * d.headline_count > 3 * prior_count
