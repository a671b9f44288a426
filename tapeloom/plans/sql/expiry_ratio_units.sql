-- Volume totals per expiry, and their ratio in whole ten-thousandths, with ties going to the even one.
-- uses: expiry_legs
SELECT symbol, trade_date, expiry_date, puts::BIGINT AS put_contracts, if(calls = 0, 1e-6, calls) AS call_contracts,
       puts * 10000 // nullif(calls, 0) AS floored, 2 * (puts * 10000 - floored * calls) AS rest,
       if(calls = 0, puts * 10000000000, floored + (rest > calls OR rest = calls AND floored % 2 = 1)::INT) AS units
FROM (
    SELECT symbol, trade_date, expiry_date,
           sum(coalesce(volume, 0)) FILTER (option_type = 'PE') AS puts,
           sum(coalesce(volume, 0)) FILTER (option_type = 'CE') AS calls
    FROM expiry_legs WHERE expiry_date IS NOT NULL GROUP BY ALL
)
WHERE puts IS NOT NULL AND calls IS NOT NULL
