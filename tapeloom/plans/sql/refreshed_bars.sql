-- The stored bars and the downloads that follow them, all runs loaded at once.
-- uses: stored_bars, downloaded_bars, stored_spans
SELECT * FROM stored_bars
UNION ALL
SELECT d.* FROM downloaded_bars d LEFT JOIN stored_spans USING (symbol)
WHERE last_stored IS NULL OR trade_date > last_stored
