-- uses: expiry_ratio_units
SELECT symbol, trade_date, expiry_date, put_contracts, call_contracts, units / 1e4 AS pcr_ratio
FROM expiry_ratio_units
