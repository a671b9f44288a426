-- uses: ingest_news_feeds
SELECT response_id, item_no, title, published, greatest(count(*) OVER (PARTITION BY response_id) - 50, 0) AS cut_count
FROM ingest_news_feeds
WHERE provider_rank = 2
QUALIFY item_no < 50
