-- uses: listed_legs
SELECT symbol, trade_date, count(*) AS leg_count,
       sum(if(option_type = 'PE', open_interest, 0))::BIGINT AS put_contracts,
       sum(if(option_type = 'CE', open_interest, 0))::BIGINT AS call_contracts,
       put_contracts / nullif(call_contracts, 0) AS pcr_ratio,
       CASE WHEN pcr_ratio > 1.3 THEN 'HIGH_PCR' WHEN pcr_ratio < 0.7 THEN 'LOW_PCR' ELSE 'NEUTRAL' END AS pcr_flag
FROM listed_legs
GROUP BY symbol, trade_date
