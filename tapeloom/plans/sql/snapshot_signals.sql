-- The ratios with the signals of the daily jobs, which give a date's first four rows no z-score.
-- uses: strike_ratios, strike_pcr_signals
SELECT *,
       CASE WHEN pcr_zscore > 2 THEN 'SPIKE' WHEN pcr_zscore < -2 THEN 'DIP' ELSE 'NORMAL' END AS pcr_spike_dip_signal,
       CASE WHEN pcr_ratio > 1.3 THEN 'HIGH_PCR' WHEN pcr_ratio < 0.7 THEN 'LOW_PCR' ELSE 'NEUTRAL' END AS pcr_flag
FROM (
    SELECT r.*, pcr_5day_avg, pcr_deviation,
           if(row_number() OVER (PARTITION BY symbol, trade_date ORDER BY strike) > 4, pcr_zscore, NULL) AS pcr_zscore
    FROM strike_ratios r JOIN strike_pcr_signals USING (symbol, trade_date, strike)
)
