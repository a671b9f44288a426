-- uses: traded_returns
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
FROM (
    SELECT sector, trade_date, count(*) AS member_count, avg(daily_return) AS mean_return
    FROM traded_returns JOIN listings USING (symbol) WHERE sector IS NOT NULL GROUP BY ALL
)
