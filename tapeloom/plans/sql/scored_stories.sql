-- The first copy of each title, if it has a publication time, with its score.
-- uses: dedup_headlines, score_headlines
SELECT article_id, timezone('UTC', published)::DATE AS news_date, tone, sentiment
FROM dedup_headlines JOIN score_headlines USING (article_id)
WHERE published IS NOT NULL
