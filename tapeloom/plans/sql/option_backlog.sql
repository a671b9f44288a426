-- uses: ingest_eod_archives as expiry_legs, expiry_ratio_units
SELECT dataset, symbol, count(DISTINCT trade_date) AS waiting_days,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM (
    SELECT unnest(['strike', 'volume']) AS dataset, symbol, run_date AS trade_date FROM option_chains
    UNION ALL SELECT 'expiry', symbol, trade_date FROM expiry_ratio_units WHERE symbol IS NOT NULL
) ANTI JOIN (FROM listings WHERE has_options) USING (symbol)
GROUP BY dataset, symbol
