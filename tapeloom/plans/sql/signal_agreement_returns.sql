-- uses: forward_returns, rsi_signals, daily_symbol_pcr, daily_symbol_sentiment
SELECT r.label AS rsi_label, coalesce(p.label, 'none') AS pcr_label,
       CASE WHEN mean_sentiment IS NULL THEN 'none' WHEN mean_sentiment > 1e-9 THEN 'positive'
            WHEN mean_sentiment < -1e-9 THEN 'negative' ELSE 'neutral' END AS news_mood,
       count(*) AS bar_count, avg(outcome) AS mean_return, count(*) FILTER (outcome > 0) / count(*) AS up_share
FROM forward_returns f
JOIN rsi_signals r USING (symbol, trade_date)
LEFT JOIN daily_symbol_pcr p USING (symbol, trade_date)
LEFT JOIN daily_symbol_sentiment n ON n.symbol = f.symbol AND n.news_date = f.trade_date
WHERE horizon = 1
GROUP BY 1, 2, 3
