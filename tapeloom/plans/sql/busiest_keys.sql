SELECT kind, value, count(*) AS row_count, row_count / sum(row_count) OVER (PARTITION BY kind) AS row_share
FROM (
    SELECT 'option_symbol' AS kind, symbol AS value FROM option_legs
    UNION ALL SELECT 'news_ticker', ticker FROM headlines
    UNION ALL SELECT 'title', title FROM headlines
    UNION ALL SELECT 'title_word', lower(unnest(regexp_extract_all(title, '[\p{L}\p{Nd}]+'))) FROM headlines
)
GROUP BY kind, value
QUALIFY row_count > 0.01 * sum(row_count) OVER (PARTITION BY kind)
