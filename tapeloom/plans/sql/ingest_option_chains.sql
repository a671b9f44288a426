-- uses: chain_quotes
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY item_no, option_type) - 1)::INT AS leg_no,
       symbol, run_date AS trade_date, 'OPTSTK' AS instrument, option_type, strike,
       CASE WHEN regexp_full_match(expiry_text, '\d\d-[A-Za-z]{3}-\d{4}')
            THEN try_strptime(expiry_text, '%d-%b-%Y')::DATE END AS expiry_date,
       coalesce(interest, 0) AS open_interest, coalesce(traded, 0) AS volume
FROM chain_quotes
