-- Each run's first article of a title, if it was published since the start of the day before.
-- uses: ingest_news_feeds
SELECT run_at, title, published
FROM ingest_news_feeds
QUALIFY row_number() OVER (PARTITION BY run_at, title ORDER BY provider_rank, response_id, item_no) = 1
    AND published <= run_at AND timezone('UTC', published)::DATE >= timezone('UTC', run_at)::DATE - 1
