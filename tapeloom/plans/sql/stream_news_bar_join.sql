-- uses: live_articles
SELECT DISTINCT article_id, row_id, ticker, run_date AS trade_date, published,
       CASE WHEN isfinite(open_price) AND isfinite(close_price) AND open_price > 0 AND close_price > 0
            THEN close_price / open_price - 1 END AS day_move
FROM live_articles JOIN vendor_bars USING (ticker)
WHERE date_text = strftime(run_date, '%Y-%m-%d') AND timezone('UTC', published)::DATE = run_date
