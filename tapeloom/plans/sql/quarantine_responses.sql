-- uses: ingest_option_chains, ingest_news_feeds
WITH barren AS (
    SELECT 'option_chains' AS source_table, response_id, run_date, symbol AS requested, http_status, payload,
           'OBJECT' AS expected
    FROM option_chains ANTI JOIN ingest_option_chains USING (response_id)
    UNION
    SELECT 'news_responses', response_id, timezone('UTC', run_at)::DATE, ticker, http_status, payload,
           if(provider_rank = 1, 'ARRAY', 'OBJECT')
    FROM news_responses ANTI JOIN ingest_news_feeds USING (response_id)
)
SELECT source_table, response_id, run_date, requested,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN coalesce(payload, '') = '' THEN 'empty_payload'
            WHEN json_type(if(json_valid(payload), payload, NULL)) IS DISTINCT FROM expected THEN 'bad_json'
            ELSE 'no_rows' END AS reason
FROM barren
