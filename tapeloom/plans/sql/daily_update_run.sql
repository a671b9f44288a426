-- uses: refresh_news_sentiment, refreshed_bars, interest_snapshots
SELECT 1 AS step_no, 'news' AS dataset, 'ok' AS status, count(*) AS row_count, NULL::BIGINT AS symbol_count,
       min(news_date) AS first_date, max(news_date) AS last_date
FROM refresh_news_sentiment
UNION ALL
SELECT 2, 'bars', 'ok', count(*), count(DISTINCT symbol), min(trade_date), max(trade_date) FROM refreshed_bars
UNION ALL
SELECT 3, 'pcr', 'ok', count(*), count(DISTINCT symbol), min(trade_date), max(trade_date) FROM interest_snapshots
