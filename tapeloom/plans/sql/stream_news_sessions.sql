-- uses: live_articles
WITH spaced AS (
    SELECT *, epoch_us(published) - lag(epoch_us(published)) OVER (PARTITION BY ticker ORDER BY published) AS quiet
    FROM live_articles WHERE ticker IS NOT NULL
)
SELECT ticker, min(published) AS first_published, max(published) AS last_published, count(*) AS headline_count,
       count(DISTINCT provider_rank) AS feed_count
FROM (
    SELECT *, count(*) FILTER (quiet > 7200e6) OVER (PARTITION BY ticker ORDER BY published) AS session_no
    FROM spaced
)
GROUP BY ticker, session_no
