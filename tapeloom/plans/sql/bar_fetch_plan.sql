-- uses: stored_spans
SELECT symbol, symbol || '.NS' AS ticker, last_stored AS last_date, last_stored + 1 AS fetch_from,
       CASE WHEN last_stored >= DATE '2025-05-02' THEN NULL ELSE DATE '2025-05-02' END AS fetch_to,
       CASE WHEN last_stored IS NULL THEN 'no_history' WHEN fetch_to IS NULL THEN 'up_to_date' ELSE 'due' END AS status
FROM listings LEFT JOIN stored_spans USING (symbol)
