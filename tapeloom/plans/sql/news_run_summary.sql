-- uses: ingest_news_feeds, recent_titles
WITH counted AS (
    SELECT run_at, responses,
           (SELECT count(*) FROM ingest_news_feeds a WHERE a.run_at = r.run_at) AS articles,
           (SELECT count(DISTINCT title) FROM ingest_news_feeds a WHERE a.run_at = r.run_at) AS distinct_titles,
           (SELECT count(*) FROM recent_titles t WHERE t.run_at = r.run_at) AS recent_titles,
           (SELECT count(DISTINCT title) FROM recent_titles t WHERE t.run_at <= r.run_at) AS stored_titles
    FROM (SELECT run_at, count(DISTINCT response_id) AS responses FROM news_responses GROUP BY run_at) r
)
SELECT * EXCLUDE (stored_titles), stored_titles - lag(stored_titles, 1, 0) OVER (ORDER BY run_at) AS added_titles,
       stored_titles
FROM counted
