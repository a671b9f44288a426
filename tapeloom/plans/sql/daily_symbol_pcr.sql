-- uses: stream_running_pcr
SELECT *, CASE WHEN pcr_ratio - pcr_5day_avg > 0.2 + 1e-9 THEN '1'
               WHEN pcr_ratio - pcr_5day_avg < -0.2 - 1e-9 THEN '-1' ELSE '0' END AS pcr_flag,
       CASE WHEN pcr_flag = '1' AND pcr_ratio > 1.2 THEN 'sell'
            WHEN pcr_flag = '-1' AND pcr_ratio < 0.8 THEN 'buy' ELSE 'hold' END AS label
FROM (
    SELECT symbol, trade_date, put_contracts, call_contracts, pcr_ratio,
           CASE WHEN count(pcr_ratio) OVER five = 5 THEN avg(pcr_ratio) OVER five END AS pcr_5day_avg
    FROM stream_running_pcr
    WINDOW five AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING)
)
