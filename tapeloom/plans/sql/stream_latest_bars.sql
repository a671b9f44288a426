-- uses: ingest_vendor_bars
SELECT * EXCLUDE (row_id, run_date, status), run_date, row_id
FROM ingest_vendor_bars
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, run_date DESC, row_id DESC) = 1
