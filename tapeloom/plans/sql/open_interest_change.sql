-- uses: listed_legs
WITH held AS (
    SELECT symbol, trade_date, option_type, strike, expiry_date, sum(open_interest) AS interest
    FROM listed_legs WHERE strike IS NOT NULL AND expiry_date IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT symbol, trade_date, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_date
    FROM (SELECT DISTINCT symbol, trade_date FROM held)
    QUALIFY previous_date IS NOT NULL
), compared AS (
    SELECT s.*, h.strike, h.expiry_date,
           sum(if(h.trade_date = s.trade_date, interest, 0)) AS held_now,
           sum(if(h.trade_date = s.previous_date, interest, 0)) AS held_before
    FROM (SELECT *, unnest(['CE', 'PE']) AS option_type FROM steps) s
    LEFT JOIN held h ON h.symbol = s.symbol AND h.option_type = s.option_type
                    AND h.trade_date BETWEEN s.previous_date AND s.trade_date
    GROUP BY ALL
)
SELECT symbol, trade_date, option_type, previous_date, sum(held_now)::BIGINT AS open_interest,
       sum(greatest(held_now - held_before, 0))::BIGINT AS built,
       sum(if(expiry_date >= trade_date, greatest(held_before - held_now, 0), 0))::BIGINT AS unwound,
       sum(if(expiry_date < trade_date, greatest(held_before - held_now, 0), 0))::BIGINT AS expired
FROM compared
GROUP BY ALL
