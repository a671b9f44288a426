-- uses: forward_returns, rsi_signals
SELECT label, horizon, count(*) AS bar_count, avg(outcome) AS mean_return, stddev_samp(outcome) AS std_return,
       count(*) FILTER (outcome > 0) / count(*) AS up_share
FROM forward_returns JOIN rsi_signals USING (symbol, trade_date)
GROUP BY ALL
