WITH listed AS (
    SELECT DISTINCT response_id, run_at, provider_rank, if(json_valid(payload), payload, NULL) AS body,
           CASE provider_rank WHEN 0 THEN json_extract(body, '$.results[*]') WHEN 1 THEN json_extract(body, '$[*]')
                              ELSE json_extract(body, '$.articles[*]') END AS items
    FROM news_responses WHERE http_status = 200
), timed AS (
    SELECT *,
           CASE WHEN provider_rank = 1 THEN try_cast(item ->> 'datetime' AS BIGINT)
                WHEN provider_rank = 0 AND regexp_full_match(item ->> 'pubDate', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN epoch(try_strptime(item ->> 'pubDate', '%Y-%m-%d %H:%M:%S'))
                WHEN provider_rank = 2 AND regexp_full_match(item ->> 'publishedAt', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN epoch(try_strptime(item ->> 'publishedAt', '%Y-%m-%dT%H:%M:%SZ')) END AS epoch_seconds
    FROM (SELECT * EXCLUDE (body, items), unnest(items) AS item, generate_subscripts(items, 1) AS place FROM listed)
)
SELECT response_id, (place - 1)::INT AS item_no, run_at, provider_rank,
       coalesce(if(provider_rank = 1, item ->> 'headline', item ->> 'title'), '') AS title,
       to_timestamp(CASE WHEN epoch_seconds BETWEEN -62135596800 AND 253402300799 THEN epoch_seconds END) AS published
FROM timed
