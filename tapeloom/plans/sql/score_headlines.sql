-- uses: title_scores
SELECT DISTINCT article_id, tone, probability, sentiment
FROM headlines h JOIN title_scores s ON s.title = coalesce(h.title, '')
