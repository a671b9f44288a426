-- uses: reported_legs as expiry_legs, expiry_ratio_units
WITH measured AS (
    SELECT *, CASE WHEN count(*) OVER five = 5 THEN (sum(units) OVER five + 2) // 5 END AS mean_units,
           CASE WHEN min(units) OVER own < max(units) OVER own
                THEN round_even((units - avg(units) OVER own) / stddev_samp(units) OVER own, 4) END AS pcr_zscore
    FROM expiry_ratio_units
    WINDOW own AS (PARTITION BY symbol), five AS (PARTITION BY symbol ORDER BY trade_date, expiry_date ROWS 4 PRECEDING)
)
SELECT symbol, trade_date, expiry_date, put_contracts, call_contracts, units / 1e4 AS pcr_ratio,
       mean_units / 1e4 AS pcr_5day_avg, (units - mean_units) / 1e4 AS pcr_vs_5day_avg,
       abs(pcr_vs_5day_avg) AS pcr_deviation, pcr_zscore,
       CASE WHEN pcr_zscore > 1 THEN 'Spike' WHEN pcr_zscore < -1 THEN 'Dip' ELSE 'Normal' END AS pcr_spike_dip_signal,
       CASE WHEN units - mean_units > 2000 THEN '1' WHEN units - mean_units < -2000 THEN '-1' ELSE '0' END AS pcr_flag,
       CASE WHEN pcr_flag = '1' AND units > 12000 THEN 'sell'
            WHEN pcr_flag = '-1' AND units < 8000 THEN 'buy' ELSE 'hold' END AS label
FROM measured
