-- uses: title_tokens
WITH wanted AS (
    SELECT topic, lower(array_to_string(regexp_extract_all(phrase, '[\p{L}\p{Nd}]+'), ' ')) AS spaced FROM topic_phrases
)
SELECT article_id, title, published, string_agg(DISTINCT topic, ',' ORDER BY topic) AS topics,
       count(DISTINCT spaced) AS phrase_count
FROM headlines JOIN (SELECT title, ' ' || array_to_string(words, ' ') || ' ' AS line FROM title_tokens) USING (title)
JOIN wanted ON spaced <> '' AND contains(line, ' ' || spaced || ' ')
WHERE country = 'in' AND lang = 'en' AND category = 'business'
GROUP BY ALL
