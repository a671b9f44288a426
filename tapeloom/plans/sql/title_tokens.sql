-- Every distinct title with its lower-cased runs of letters and digits.
-- uses: titles
SELECT title, list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda word: lower(word)) AS words
FROM (SELECT DISTINCT title FROM titles)
