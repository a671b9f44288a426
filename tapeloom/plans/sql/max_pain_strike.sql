-- uses: listed_legs
WITH payouts AS (
    SELECT symbol, trade_date, expiry_date, settled,
           round(sum(open_interest * greatest(if(option_type = 'CE', settled - strike, strike - settled), 0)), 2)
               AS paid
    FROM (SELECT DISTINCT symbol, trade_date, expiry_date, strike AS settled FROM listed_legs WHERE strike IS NOT NULL)
    JOIN listed_legs USING (symbol, trade_date, expiry_date)
    GROUP BY ALL
)
SELECT symbol, trade_date, expiry_date, count(*) AS strike_count,
       first(settled ORDER BY paid, settled) AS max_pain_strike, min(paid) AS payout
FROM payouts
GROUP BY ALL
