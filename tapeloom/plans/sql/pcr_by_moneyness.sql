-- uses: pcr_by_strike, bars
SELECT p.symbol, p.trade_date,
       CASE WHEN close_price IS NULL THEN 'unknown' WHEN strike / close_price < 0.98 THEN 'below'
            WHEN strike / close_price > 1.02 THEN 'above' ELSE 'near' END AS band,
       b.trade_date AS close_date, close_price, count(*) AS strike_count,
       sum(put_contracts)::BIGINT AS put_contracts, sum(call_contracts)::BIGINT AS call_contracts,
       sum(put_contracts) / nullif(sum(call_contracts), 0) AS pcr_ratio
FROM pcr_by_strike p
ASOF LEFT JOIN (SELECT * FROM bars WHERE close_price > 0) b ON p.symbol = b.symbol AND p.trade_date >= b.trade_date
GROUP BY 1, 2, 3, 4, 5
