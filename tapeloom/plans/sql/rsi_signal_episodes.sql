-- uses: rsi_signals
WITH marked AS (
    SELECT *, label IS DISTINCT FROM lag(label) OVER w AS starts, lead(trade_date) OVER w IS NULL AS is_last
    FROM rsi_signals
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, label, count(*) AS bar_count,
       if(label = 'BUY', min(rsi), max(rsi)) AS extreme_rsi, bool_or(is_last) AS is_open
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY trade_date) AS episode FROM marked)
WHERE label <> 'HOLD'
GROUP BY symbol, episode, label
