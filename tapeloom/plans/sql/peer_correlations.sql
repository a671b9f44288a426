-- uses: traded_returns
WITH members AS (SELECT symbol, industry, trade_date, daily_return FROM traded_returns JOIN listings USING (symbol))
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INT AS peer_rank,
       peer, shared_days, correlation
FROM (
    SELECT a.symbol, b.symbol AS peer, count(*) AS shared_days, corr(a.daily_return, b.daily_return) AS correlation
    FROM members a JOIN members b USING (industry, trade_date)
    WHERE a.symbol <> b.symbol
    GROUP BY 1, 2
    HAVING count(*) >= 30 AND stddev_samp(a.daily_return) > 1e-9 AND stddev_samp(b.daily_return) > 1e-9
)
QUALIFY peer_rank <= 3
