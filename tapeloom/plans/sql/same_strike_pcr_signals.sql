-- uses: pcr_by_strike
WITH averaged AS (
    SELECT symbol, trade_date, strike, pcr_ratio,
           CASE WHEN count(pcr_ratio) OVER five = 5 THEN avg(pcr_ratio) OVER five END AS pcr_5day_avg,
           pcr_ratio - pcr_5day_avg AS pcr_deviation
    FROM pcr_by_strike
    WINDOW five AS (PARTITION BY symbol, strike ORDER BY trade_date ROWS 4 PRECEDING)
)
SELECT *, CASE WHEN count(pcr_deviation) OVER w = 5 AND stddev_samp(pcr_deviation) OVER w >= 1e-9
               THEN pcr_deviation / stddev_samp(pcr_deviation) OVER w END AS pcr_zscore,
       CASE WHEN pcr_zscore > 2 THEN 'SPIKE' WHEN pcr_zscore < -2 THEN 'DIP' ELSE 'NORMAL' END AS pcr_spike_dip_signal
FROM averaged
WINDOW w AS (PARTITION BY symbol, strike ORDER BY trade_date ROWS 4 PRECEDING)
