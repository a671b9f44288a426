-- The articles published between the start of the day before they were received and their receipt.
SELECT DISTINCT article_id, provider_rank, ticker, published
FROM headlines
WHERE published <= received_at AND timezone('UTC', published)::DATE >= timezone('UTC', received_at)::DATE - 1
