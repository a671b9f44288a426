-- uses: listed_legs
WITH first_lines AS (
    SELECT symbol, trade_date, first(expiry_date ORDER BY leg_id) AS first_expiry
    FROM option_legs WHERE instrument = 'OPTSTK' GROUP BY ALL
)
SELECT symbol, trade_date, strike, first_expiry AS expiry_date,
       sum(if(option_type = 'PE', open_interest, 0))::BIGINT AS put_contracts,
       sum(if(option_type = 'CE', open_interest, 0))::BIGINT AS call_contracts,
       put_contracts / nullif(call_contracts, 0) AS pcr_ratio,
       CASE WHEN pcr_ratio > 1.3 THEN 'HIGH_PCR' WHEN pcr_ratio < 0.7 THEN 'LOW_PCR' ELSE 'NEUTRAL' END AS pcr_flag
FROM listed_legs JOIN first_lines USING (symbol, trade_date)
WHERE strike IS NOT NULL
GROUP BY symbol, trade_date, strike, first_expiry
