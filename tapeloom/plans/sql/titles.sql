-- The titles that `title_tokens` reads, unless a statement puts others in their place.
SELECT coalesce(title, '') AS title FROM headlines
