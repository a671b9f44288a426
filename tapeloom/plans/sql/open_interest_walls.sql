-- uses: listed_legs
SELECT symbol, trade_date, option_type,
       (row_number() OVER (side ORDER BY interest DESC, strike))::INT AS wall_rank,
       strike, interest AS open_interest, interest / sum(interest) OVER side AS interest_share
FROM (
    SELECT symbol, trade_date, option_type, strike, sum(open_interest)::BIGINT AS interest
    FROM listed_legs WHERE strike IS NOT NULL GROUP BY ALL HAVING interest > 0
)
WINDOW side AS (PARTITION BY symbol, trade_date, option_type)
QUALIFY wall_rank <= 3
