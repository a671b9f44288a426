SELECT sha256(title) AS title_hash, title, article_id, provider_rank, published, received_at,
       count(*) OVER (PARTITION BY title) AS copies
FROM (SELECT DISTINCT * REPLACE (coalesce(title, '') AS title) FROM headlines)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY received_at, provider_rank, article_id) = 1
