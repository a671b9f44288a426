-- uses: streamed_bars as bars, rsi_signals, ingest_vendor_bars, stored_spans
WITH reached AS (
    SELECT r.run_date, l.symbol,
           greatest(max(last_stored), max(d.trade_date) FILTER (d.run_date < r.run_date)) AS held,
           greatest(max(last_stored), max(d.trade_date) FILTER (d.run_date <= r.run_date)) AS last_date
    FROM (SELECT DISTINCT run_date FROM vendor_bars) r CROSS JOIN listings l
    LEFT JOIN stored_spans s ON s.symbol = l.symbol
    LEFT JOIN (FROM ingest_vendor_bars WHERE status = 'accepted') d ON d.symbol = l.symbol
    GROUP BY ALL
)
SELECT run_date, r.symbol, held + 1 AS fetch_from,
       CASE WHEN held IS NULL THEN 'no_history' WHEN held + 1 > run_date THEN 'up_to_date' ELSE 'due' END AS status,
       (SELECT count(*) FROM bars b
        WHERE b.symbol = r.symbol AND b.trade_date <= last_date AND (held IS NULL OR b.trade_date > held)) AS added_bars,
       last_date, close_price, rsi, label
FROM reached r
LEFT JOIN (FROM bars JOIN rsi_signals USING (symbol, trade_date)) n ON n.symbol = r.symbol AND n.trade_date = last_date
