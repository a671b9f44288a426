-- uses: chain_quotes
WITH quoted AS (
    SELECT symbol, count(DISTINCT run_date) AS days, min(run_date) AS first_date,
           (SELECT min(run_date) FROM option_chains) AS founding_date
    FROM chain_quotes GROUP BY symbol
)
SELECT symbol,
       CASE WHEN has_options IS NOT TRUE THEN 'unlisted'
            WHEN first_date = founding_date THEN 'member' ELSE 'no_history' END AS status,
       founding_date, if(status = 'member', days, 0) AS stored_days, days - stored_days AS waiting_days, first_date
FROM quoted LEFT JOIN listings USING (symbol)
