-- Both directions of every link between companies that share at least two titles.
-- uses: tag_entities
WITH named AS (SELECT DISTINCT title, symbol FROM tag_entities JOIN headlines USING (article_id))
SELECT a.symbol AS source, b.symbol AS target, count(*) AS weight
FROM named a JOIN named b USING (title)
WHERE a.symbol <> b.symbol
GROUP BY ALL HAVING weight >= 2
