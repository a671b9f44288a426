-- uses: ingest_vendor_bars
WITH unlisted_downloads AS (
    SELECT left(ticker, -3) AS symbol, checked.run_date, trade_date
    FROM ingest_vendor_bars AS checked JOIN vendor_bars USING (row_id)
    WHERE status = 'unknown_ticker' AND ends_with(ticker, '.NS')
), option_days AS (
    SELECT 'strike_pcr' AS stream, symbol, run_date AS held_day FROM option_chains
    UNION ALL
    SELECT 'running_pcr', symbol, trade_date FROM option_legs
    WHERE instrument = 'OPTSTK' AND option_type IN ('CE', 'PE')
)
SELECT stream, symbol, count(DISTINCT held_day) AS waiting_days, min(held_day) AS first_date, max(held_day) AS last_date
FROM (
    SELECT * FROM option_days ANTI JOIN (FROM listings WHERE has_options) USING (symbol)
    UNION ALL SELECT 'bar_features', symbol, run_date FROM unlisted_downloads
    UNION ALL SELECT 'latest_bars', symbol, max(trade_date) FROM unlisted_downloads
              WHERE trade_date <= run_date GROUP BY symbol
)
GROUP BY stream, symbol
