-- uses: refresh_news_sentiment
SELECT * FROM refresh_news_sentiment
