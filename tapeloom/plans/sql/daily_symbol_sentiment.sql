-- uses: scored_stories, tag_entities
SELECT symbol, news_date, count(*) AS headline_count, count(*) FILTER (tone = 'Positive') AS positive_count,
       count(*) FILTER (tone = 'Negative') AS negative_count, avg(sentiment) AS mean_sentiment
FROM scored_stories JOIN tag_entities USING (article_id)
GROUP BY ALL
