-- Volume ratios per strike from each day's first response with both calls and puts.
-- uses: ingest_option_chains
WITH two_sided AS (
    SELECT response_id, upper(symbol) AS name, trade_date AS run_date,
           first(expiry_date ORDER BY option_type, leg_no) AS first_expiry
    FROM ingest_option_chains JOIN listings USING (symbol)
    WHERE has_options
    GROUP BY 1, 2, 3 HAVING count(DISTINCT option_type) = 2
)
SELECT name AS symbol, trade_date, strike, first_expiry AS expiry_date,
       sum(if(option_type = 'PE', volume, 0))::BIGINT AS put_volume,
       sum(if(option_type = 'CE', volume, 0))::BIGINT AS call_volume,
       put_volume / nullif(call_volume, 0) AS pcr_ratio
FROM (SELECT * FROM two_sided QUALIFY response_id = min(response_id) OVER (PARTITION BY name, run_date))
JOIN ingest_option_chains USING (response_id)
WHERE strike IS NOT NULL
GROUP BY name, trade_date, strike, first_expiry
