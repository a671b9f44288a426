-- uses: scored_stories
SELECT news_date, count(*) AS headline_count, count(*) FILTER (tone = 'Negative') AS negative_count,
       count(*) FILTER (tone = 'Neutral') AS neutral_count, count(*) FILTER (tone = 'Positive') AS positive_count,
       avg(sentiment) AS mean_sentiment, sum(sum(sentiment)) OVER w / sum(count(*)) OVER w AS mean_sentiment_7d
FROM scored_stories
GROUP BY news_date
WINDOW w AS (ORDER BY news_date RANGE INTERVAL 6 DAYS PRECEDING)
