-- uses: bars
WITH steps AS (
    SELECT symbol, trade_date AS resumed, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS paused
    FROM bars
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT trade_date FROM bars) ON trade_date > paused AND trade_date < resumed
GROUP BY symbol, paused
