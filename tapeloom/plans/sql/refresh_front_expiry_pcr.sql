-- uses: chain_quotes
WITH totals AS (
    SELECT symbol, run_date, response_id, front_expiry,
           coalesce(sum(traded) FILTER (listed_under = front_expiry AND option_type = 'PE'), 0) AS put_volume,
           coalesce(sum(traded) FILTER (listed_under = front_expiry AND option_type = 'CE'), 0) AS call_volume,
           coalesce(sum(interest) FILTER (listed_under = front_expiry AND option_type = 'PE'), 0) AS puts,
           coalesce(sum(interest) FILTER (listed_under = front_expiry AND option_type = 'CE'), 0) AS calls
    FROM chain_quotes JOIN listings USING (symbol) WHERE has_options GROUP BY ALL
), ratios AS (
    SELECT *, puts * 100 // nullif(calls, 0) AS floored, 2 * (puts * 100 - floored * calls) AS rest,
           if(calls = 0, puts * 10000000000, floored + (rest > calls OR rest = calls AND floored % 2 = 1)::INT) AS cents
    FROM totals
    WHERE symbol IN (SELECT symbol FROM totals WHERE run_date = (SELECT min(run_date) FROM option_chains))
    QUALIFY response_id = min(response_id) OVER (PARTITION BY symbol, run_date)
)
SELECT symbol, run_date AS trade_date, front_expiry AS expiry_text,
       put_volume::BIGINT AS put_contracts, call_volume::BIGINT AS call_contracts, cents / 100 AS pcr_ratio,
       if(count(*) OVER five = 5, sum(cents) OVER five / 500, NULL) AS pcr_5day_avg,
       if(count(*) OVER five = 5, (5 * cents - sum(cents) OVER five) / 500, NULL) AS pcr_vs_5day_avg,
       abs(pcr_vs_5day_avg) AS pcr_deviation,
       CASE WHEN min(cents) OVER five < max(cents) OVER five
            THEN 100 * pcr_vs_5day_avg / stddev_samp(cents) OVER five END AS pcr_zscore,
       CASE WHEN pcr_zscore > 2 THEN 'Spike' WHEN pcr_zscore < -2 THEN 'Dip' ELSE 'Normal' END AS pcr_spike_dip_signal,
       CASE WHEN pcr_vs_5day_avg > 0.2 THEN '1' WHEN pcr_vs_5day_avg < -0.2 THEN '-1' ELSE '0' END AS pcr_flag,
       CASE WHEN pcr_flag = '1' AND cents > 120 THEN 'sell'
            WHEN pcr_flag = '-1' AND cents < 80 THEN 'buy' ELSE 'hold' END AS label
FROM ratios
WINDOW five AS (PARTITION BY symbol ORDER BY run_date ROWS 4 PRECEDING)
