-- uses: traded_returns, rsi_round_trips
WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM rsi_round_trips t
        WHERE t.symbol = r.symbol AND entry_date < trade_date AND (exit_date IS NULL OR exit_date >= trade_date)
    ) AS held
    FROM traded_returns r
), days AS (
    SELECT trade_date, count(*) FILTER (held) AS positions,
           (SELECT count(*) FROM rsi_round_trips WHERE entry_date = trade_date) AS entries,
           (SELECT count(*) FROM rsi_round_trips WHERE exit_date = trade_date) AS exits,
           coalesce(avg(daily_return) FILTER (held), 0) AS portfolio_return, avg(daily_return) AS market_return
    FROM marked GROUP BY trade_date
), compounded AS (
    SELECT *, product(1 + portfolio_return) OVER (ORDER BY trade_date) AS portfolio_value,
           product(1 + market_return) OVER (ORDER BY trade_date) AS market_value
    FROM days
)
SELECT *, 1 - portfolio_value / greatest(1, max(portfolio_value) OVER (ORDER BY trade_date)) AS drawdown FROM compounded
