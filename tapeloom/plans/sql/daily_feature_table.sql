-- uses: bars, rsi_signals, macd_lines, returns_volatility, daily_symbol_pcr, daily_symbol_sentiment
WITH spans AS (
    SELECT *, coalesce(lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date), trade_date - 1) AS since
    FROM bars
), pooled AS (
    SELECT s.symbol, trade_date, close_price, coalesce(sum(headline_count), 0)::BIGINT AS stories,
           sum(headline_count * mean_sentiment) / sum(headline_count) AS pooled_sentiment
    FROM spans s
    LEFT JOIN daily_symbol_sentiment n ON n.symbol = s.symbol AND news_date > since AND news_date <= trade_date
    GROUP BY ALL
), with_ratio AS (
    SELECT b.*, if(p.trade_date >= b.trade_date - 5, p.trade_date, NULL) AS pcr_date, p.pcr_ratio AS latest_ratio
    FROM pooled b ASOF LEFT JOIN daily_symbol_pcr p ON p.symbol = b.symbol AND b.trade_date >= p.trade_date
)
SELECT symbol, trade_date, close_price, rsi, rsi_flag, macd_hist, daily_return, volatility_5, pcr_date,
       if(pcr_date IS NULL, NULL, latest_ratio) AS pcr_ratio, stories AS headline_count,
       pooled_sentiment AS mean_sentiment
FROM with_ratio
JOIN rsi_signals USING (symbol, trade_date)
JOIN macd_lines USING (symbol, trade_date)
JOIN returns_volatility USING (symbol, trade_date)
