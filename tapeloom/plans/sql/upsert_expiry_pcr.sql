-- uses: backfill_expiry_pcr, listed_legs
WITH totals AS (
    SELECT symbol, trade_date, expiry_date, sum(volume) FILTER (option_type = 'PE') AS puts,
           sum(volume) FILTER (option_type = 'CE') AS calls
    FROM listed_legs WHERE expiry_date IS NOT NULL GROUP BY ALL HAVING count(DISTINCT option_type) = 2
), provisional AS (
    SELECT symbol, trade_date, expiry_date, puts::BIGINT AS put_contracts, if(calls = 0, 1e-6, calls) AS call_contracts,
           round_even(puts * 1e4 / call_contracts, 0) / 1e4 AS pcr_ratio
    FROM totals
)
SELECT p.*, NULL::DOUBLE AS previous_ratio, 'kept' AS outcome
FROM provisional p ANTI JOIN backfill_expiry_pcr USING (symbol, trade_date, expiry_date)
UNION ALL
SELECT symbol, trade_date, expiry_date, b.put_contracts, b.call_contracts, b.pcr_ratio, p.pcr_ratio,
       if(p.pcr_ratio IS NULL, 'inserted', 'replaced')
FROM backfill_expiry_pcr b LEFT JOIN provisional p USING (symbol, trade_date, expiry_date)
