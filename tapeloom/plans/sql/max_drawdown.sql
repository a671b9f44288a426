-- uses: bars
WITH falls AS (
    SELECT symbol, trade_date, close_price, max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak,
           1 - close_price / peak AS drawdown
    FROM bars WHERE close_price > 0
), troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_date) = 1
)
SELECT symbol, t.drawdown AS max_drawdown,
       min(f.trade_date) FILTER (t.drawdown > 0 AND f.trade_date <= t.trade_date AND f.close_price = t.peak)
           AS peak_date,
       min(t.trade_date) FILTER (t.drawdown > 0) AS trough_date,
       min(f.trade_date) FILTER (t.drawdown > 0 AND f.trade_date > t.trade_date AND f.close_price >= t.peak)
           AS recovery_date
FROM troughs t JOIN falls f USING (symbol)
GROUP BY symbol, t.drawdown
