-- uses: bars
SELECT symbol, grain, date_trunc(grain, trade_date)::DATE AS period_start,
       first(open_price ORDER BY trade_date) FILTER (open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY trade_date) FILTER (close_price IS NOT NULL) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM bars)
GROUP BY 1, 2, 3
