-- Open-interest ratios per strike from each day's first response with legs.
-- uses: ingest_option_chains
SELECT symbol, trade_date, strike, first_expiry AS expiry_date,
       sum(if(option_type = 'PE', open_interest, 0))::BIGINT AS put_contracts,
       sum(if(option_type = 'CE', open_interest, 0))::BIGINT AS call_contracts,
       put_contracts / nullif(call_contracts, 0) AS pcr_ratio
FROM (
    SELECT *, first_value(expiry_date) OVER (PARTITION BY response_id ORDER BY leg_no) AS first_expiry
    FROM ingest_option_chains JOIN listings USING (symbol)
    WHERE has_options
    QUALIFY response_id = min(response_id) OVER (PARTITION BY symbol, trade_date)
)
WHERE strike IS NOT NULL
GROUP BY symbol, trade_date, strike, first_expiry
