WITH arrivals AS (
    SELECT provider_rank, title, epoch_us(min(received_at)) AS micros FROM headlines WHERE title <> '' GROUP BY ALL
), leads AS (
    SELECT a.provider_rank AS feed_a, b.provider_rank AS feed_b, (b.micros - a.micros) / 1e6 AS ahead
    FROM arrivals a JOIN arrivals b USING (title)
)
SELECT feed_a, feed_b,
       (SELECT count(*) FROM arrivals WHERE provider_rank = feed_a) AS titles_a,
       (SELECT count(*) FROM arrivals WHERE provider_rank = feed_b) AS titles_b,
       count(ahead) AS shared_titles, count(*) FILTER (ahead > 0) AS a_first, count(*) FILTER (ahead < 0) AS b_first,
       avg(ahead) AS mean_lead_seconds
FROM (VALUES (0, 1), (0, 2), (1, 2)) pairs(feed_a, feed_b) LEFT JOIN leads USING (feed_a, feed_b)
GROUP BY feed_a, feed_b
