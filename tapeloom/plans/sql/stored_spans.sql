-- How many days each symbol has stored, and the last of them.
SELECT symbol, count(DISTINCT trade_date) AS stored_days, max(trade_date) AS last_stored
FROM bar_history
GROUP BY symbol
