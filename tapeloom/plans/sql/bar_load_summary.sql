-- uses: stored_spans, ingest_vendor_bars
SELECT symbol, coalesce(stored_days, 0) AS stored_bars, last_stored, count(row_id) AS fetched_rows,
       count(*) FILTER (status <> 'accepted') AS rejected_rows,
       count(*) FILTER (status = 'accepted' AND trade_date <= last_stored) AS stale_rows,
       count(DISTINCT trade_date) FILTER (status = 'accepted' AND coalesce(trade_date > last_stored, true))
           AS added_bars,
       greatest(last_stored, max(trade_date) FILTER (status = 'accepted')) AS last_date
FROM listings LEFT JOIN stored_spans USING (symbol) LEFT JOIN ingest_vendor_bars USING (symbol)
GROUP BY symbol, stored_days, last_stored
