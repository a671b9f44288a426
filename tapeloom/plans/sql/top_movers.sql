-- uses: traded_returns
SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, symbol))::INT AS move_rank,
       symbol, close_price, daily_return
FROM traded_returns
WHERE daily_return <> 0
QUALIFY move_rank <= 10
