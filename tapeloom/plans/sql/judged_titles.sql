-- The hand labels that have a title and one of the three tones.
SELECT title, tone AS given FROM headline_labels WHERE title IS NOT NULL AND tone IN ('Negative', 'Neutral', 'Positive')
