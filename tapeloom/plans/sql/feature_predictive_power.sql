-- uses: daily_feature_table
WITH ahead AS (
    SELECT *, lead(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_close FROM daily_feature_table
), pairs AS (
    SELECT trade_date, feature, round(value, 8) AS value, round(next_close / close_price - 1, 8) AS outcome
    FROM (UNPIVOT ahead ON rsi, macd_hist, daily_return, volatility_5, pcr_ratio, headline_count, mean_sentiment
          INTO NAME feature VALUE value)
    WHERE close_price > 0 AND next_close > 0
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feature, trade_date ORDER BY value) AS by_value,
           row_number() OVER (PARTITION BY feature, trade_date ORDER BY outcome) AS by_outcome
    FROM pairs
), days AS (
    SELECT feature, trade_date, count(*) AS symbols, corr(x, y) AS coefficient
    FROM (SELECT *, avg(by_value) OVER (PARTITION BY feature, trade_date, value) AS x,
                 avg(by_outcome) OVER (PARTITION BY feature, trade_date, outcome) AS y FROM numbered)
    GROUP BY ALL HAVING count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)
)
SELECT feature, count(coefficient) AS day_count, coalesce(sum(symbols), 0)::BIGINT AS pair_count,
       avg(coefficient) AS mean_coefficient, stddev_samp(coefficient) AS std_coefficient
FROM (SELECT unnest(['rsi', 'macd_hist', 'daily_return', 'volatility_5', 'pcr_ratio', 'headline_count',
                     'mean_sentiment']) AS feature)
LEFT JOIN days USING (feature)
GROUP BY ALL
