SELECT DISTINCT row_id, run_date, symbol,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS trade_date,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       volume,
       CASE WHEN symbol IS NULL THEN 'unknown_ticker' WHEN trade_date IS NULL THEN 'bad_date'
            WHEN trade_date > run_date THEN 'future_date' ELSE 'accepted' END AS status
FROM vendor_bars LEFT JOIN listings ON ticker = symbol || '.NS'
