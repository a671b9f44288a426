-- The calls and puts on shares that are listed with options.
SELECT symbol, sector, trade_date, option_type, CASE WHEN isfinite(strike) THEN strike END AS strike, expiry_date,
       coalesce(open_interest, 0) AS open_interest, coalesce(volume, 0) AS volume
FROM option_legs JOIN listings USING (symbol)
WHERE has_options AND instrument = 'OPTSTK' AND option_type IN ('CE', 'PE')
