-- Every distinct title with the tone, probability and sentiment of the token weights.
-- uses: title_tokens
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS title_no FROM title_tokens), logits AS (
    SELECT title_no, coalesce(sum(w_negative), 0) AS negative, coalesce(sum(w_neutral), 0) AS neutral,
           coalesce(sum(w_positive), 0) AS positive, greatest(negative, neutral, positive) AS top
    FROM (SELECT title_no, unnest(list_append(words[1:512], NULL)) AS token FROM numbered)
    LEFT JOIN model_weights USING (token)
    GROUP BY title_no
)
SELECT title, CASE top WHEN negative THEN 'Negative' WHEN neutral THEN 'Neutral' ELSE 'Positive' END AS tone,
       1 / (exp(negative - top) + exp(neutral - top) + exp(positive - top)) AS probability,
       round(probability, 3) * CASE tone WHEN 'Positive' THEN 1 WHEN 'Negative' THEN -1 ELSE 0 END AS sentiment
FROM numbered JOIN logits USING (title_no)
