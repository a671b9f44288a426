-- uses: forward_returns, rsi_by_length
WITH settings AS (
    SELECT *, unnest(['BUY', 'SELL']) AS label
    FROM (SELECT *, unnest([20, 25, 30, 35]) AS lower_limit FROM (SELECT unnest([7, 14, 21, 28]) AS rsi_length))
), tested AS (
    SELECT settings.*,
           if(if(label = 'BUY', lower_limit - rsi, rsi - (100 - lower_limit)) > 1e-9, outcome, NULL) AS followed
    FROM settings
    LEFT JOIN (FROM rsi_by_length JOIN forward_returns USING (symbol, trade_date) WHERE horizon = 5) USING (rsi_length)
)
SELECT rsi_length, lower_limit, label, count(followed) AS signal_count, avg(followed) AS mean_return,
       avg(if(label = 'BUY', followed > 0, followed < 0)::INT) AS hit_share
FROM tested
GROUP BY ALL
