-- uses: pcr_by_strike, strike_pcr_signals, interest_snapshots
WITH merged AS (
    SELECT p.* EXCLUDE (pcr_flag), pcr_5day_avg AS stored_mean, 'stored' AS origin
    FROM pcr_by_strike p JOIN strike_pcr_signals USING (symbol, trade_date, strike)
    UNION ALL
    SELECT s.*, NULL, 'new' FROM interest_snapshots s ANTI JOIN pcr_by_strike USING (symbol, trade_date, strike)
)
SELECT * EXCLUDE (stored_mean, origin),
       CASE WHEN origin = 'stored' THEN stored_mean
            WHEN count(pcr_ratio) OVER five = 5 THEN avg(pcr_ratio) OVER five END AS pcr_5day_avg,
       origin
FROM merged
WINDOW five AS (PARTITION BY symbol ORDER BY trade_date, strike ROWS 4 PRECEDING)
