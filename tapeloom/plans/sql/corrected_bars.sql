-- The stored bars with all downloads upserted.
-- uses: upsert_bar_corrections
SELECT * EXCLUDE (outcome) FROM upsert_bar_corrections
