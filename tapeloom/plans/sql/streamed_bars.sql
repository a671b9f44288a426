-- The stored bars and the downloads that follow them, loaded run by run.
-- uses: stored_bars, ingest_vendor_bars, stored_spans
SELECT * FROM stored_bars
UNION ALL
SELECT d.* EXCLUDE (row_id, run_date, status)
FROM ingest_vendor_bars d LEFT JOIN stored_spans USING (symbol)
WHERE status = 'accepted' AND (last_stored IS NULL OR trade_date > last_stored)
  AND NOT EXISTS (
      SELECT 1 FROM ingest_vendor_bars e
      WHERE e.status = 'accepted' AND e.symbol = d.symbol AND e.run_date < d.run_date AND e.trade_date >= d.trade_date
  )
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
