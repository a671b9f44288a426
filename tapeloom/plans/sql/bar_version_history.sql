-- uses: stored_bars, ingest_vendor_bars
WITH observed AS (
    SELECT * FROM stored_bars
    UNION ALL BY NAME
    SELECT * EXCLUDE (row_id, status) FROM ingest_vendor_bars WHERE status = 'accepted'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, trade_date, run_date)
), opening AS (
    SELECT *, [open_price, high_price, low_price, close_price]::VARCHAR || coalesce(volume::VARCHAR, '') AS content
    FROM observed
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY symbol, trade_date ORDER BY run_date NULLS FIRST)
)
SELECT symbol, trade_date, (row_number() OVER w)::INT AS version_no, run_date AS known_from,
       lead(run_date) OVER w AS known_until, open_price, high_price, low_price, close_price, volume
FROM opening
WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY run_date NULLS FIRST)
