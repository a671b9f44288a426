-- uses: judged_titles as titles, title_scores
WITH cells AS (
    SELECT *, unnest(['Negative', 'Neutral', 'Positive']) AS predicted
    FROM (SELECT unnest(['Negative', 'Neutral', 'Positive']) AS given)
)
SELECT given AS tone, predicted AS predicted_tone, count(title) AS row_count,
       count(title) / nullif(sum(count(title)) OVER (PARTITION BY given), 0) AS share_of_tone,
       count(title) / nullif(sum(count(title)) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM cells
LEFT JOIN (SELECT title, given, tone AS predicted FROM judged_titles JOIN title_scores USING (title))
USING (given, predicted)
GROUP BY given, predicted
