-- The latest accepted download of each symbol and date.
-- uses: ingest_vendor_bars
SELECT * EXCLUDE (row_id, run_date, status)
FROM ingest_vendor_bars
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY run_date DESC, row_id DESC) = 1
