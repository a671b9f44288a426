-- uses: title_tokens
WITH names AS MATERIALIZED (
    SELECT symbol, row_number() OVER () AS name_no, regexp_extract_all(name, '[\p{L}\p{Nd}]+') AS words
    FROM (SELECT symbol, unnest(aliases) AS name FROM listings)
), name_words AS (
    SELECT symbol, name_no, len(words) AS size, lower(unnest(words)) AS word, generate_subscripts(words, 1) AS in_name
    FROM names
), article_words AS (
    SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) AS in_title
    FROM (SELECT DISTINCT article_id, title FROM headlines) JOIN title_tokens USING (title)
), matches AS (
    SELECT article_id, symbol, in_title - in_name AS start
    FROM article_words JOIN name_words USING (word)
    GROUP BY article_id, symbol, name_no, size, start HAVING count(*) = size
)
SELECT article_id, symbol, min(start)::INT AS first_token FROM matches GROUP BY ALL
