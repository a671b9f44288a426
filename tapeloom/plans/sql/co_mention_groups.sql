-- uses: co_mention_links
WITH RECURSIVE reached AS (
    SELECT symbol AS origin, symbol FROM listings
    UNION
    SELECT origin, target FROM reached JOIN co_mention_links ON source = symbol WHERE origin < target
)
SELECT symbol, group_symbol, count(*) OVER (PARTITION BY group_symbol) AS group_size,
       (SELECT count(*) FROM co_mention_links WHERE source = symbol) AS link_count
FROM (SELECT symbol, min(origin) AS group_symbol FROM reached GROUP BY symbol)
