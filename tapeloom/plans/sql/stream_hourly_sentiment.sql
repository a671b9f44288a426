-- uses: live_articles, score_headlines
SELECT provider_rank, to_timestamp(floor(epoch(published) / 3600) * 3600) AS hour_start, count(*) AS headline_count,
       count(*) FILTER (tone = 'Negative') AS negative_count, count(*) FILTER (tone = 'Positive') AS positive_count,
       avg(sentiment) AS mean_sentiment
FROM live_articles JOIN score_headlines USING (article_id)
GROUP BY ALL
