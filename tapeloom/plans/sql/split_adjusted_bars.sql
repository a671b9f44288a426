-- uses: bars
WITH priced AS (
    SELECT *, lag(close_price) OVER w AS previous, lead(close_price) OVER w AS later,
           lag(close_price, 2) OVER w AS earlier,
           greatest(previous / close_price, close_price / previous) AS jump,
           CASE WHEN abs(jump - 1.5) < 0.25 THEN 1.5 WHEN abs(jump - 2.5) < 0.25 THEN 2.5 ELSE round(jump) END AS size,
           if(size IN (1.5, 2.5), 0.05, 0.1) AS slack, if(previous > close_price, size, 1 / size) AS ratio
    FROM bars WHERE close_price > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), splits AS (
    SELECT symbol, trade_date AS split_date, ratio, later IS NOT NULL AS confirmed
    FROM priced
    WHERE size > 1 AND abs(close_price * ratio / previous - 1) <= slack
      AND (open_price IS NULL OR abs(open_price * ratio / previous - 1) <= slack)
      AND (earlier IS NULL OR abs(earlier / previous - 1) <= 0.3)
      AND (later IS NULL OR abs(later * ratio / previous - 1) <= 0.3)
), factors AS (
    SELECT symbol, trade_date, max(ratio) FILTER (confirmed AND split_date = trade_date) AS split_ratio,
           max(ratio) FILTER (NOT confirmed AND split_date = trade_date) AS pending_ratio,
           coalesce(product(ratio) FILTER (confirmed AND split_date > trade_date), 1) AS adjustment
    FROM bars LEFT JOIN splits USING (symbol)
    GROUP BY ALL
)
SELECT symbol, trade_date, open_price / adjustment AS open_price, high_price / adjustment AS high_price,
       low_price / adjustment AS low_price, close_price / adjustment AS close_price,
       round(volume * adjustment)::BIGINT AS volume, split_ratio, adjustment, pending_ratio
FROM bars JOIN factors USING (symbol, trade_date)
