-- uses: bars, price_levels
WITH next_bars AS (
    SELECT symbol, trade_date, lead(high_price) OVER w AS next_high, lead(low_price) OVER w AS next_low
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), levels AS (
    UNPIVOT price_levels ON COLUMNS('[rs][1-4]$') INTO NAME level_name VALUE price
)
SELECT symbol, level_name, count(*) AS test_count,
       count(*) FILTER (if(level_name[-2] = 'r', next_high > price - 1e-6, next_low < price + 1e-6)) AS hit_count,
       hit_count / test_count AS hit_share
FROM levels JOIN next_bars USING (symbol, trade_date)
WHERE price IS NOT NULL AND next_high IS NOT NULL AND next_low IS NOT NULL
GROUP BY symbol, level_name
