SELECT DISTINCT article_id, symbol, timezone('UTC', published)::DATE AS news_date, published,
       coalesce(title, '') AS title
FROM headlines JOIN listings ON ticker = symbol || '.NS'
WHERE provider_rank = 1 AND news_date = timezone('UTC', received_at)::DATE
