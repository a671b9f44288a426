-- uses: recent_titles as titles, title_scores
SELECT title, run_at, timezone('UTC', published)::DATE AS news_date,
       strftime(news_date, '%d-%m-%Y 00:00:00 ') AS date_label, sentiment
FROM recent_titles JOIN title_scores USING (title)
QUALIFY run_at = min(run_at) OVER (PARTITION BY title)
