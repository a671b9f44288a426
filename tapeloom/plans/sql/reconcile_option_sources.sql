-- uses: pcr_by_strike, interest_snapshots
WITH shared_days AS (SELECT symbol, trade_date FROM pcr_by_strike INTERSECT SELECT symbol, trade_date
    FROM interest_snapshots)
SELECT symbol, trade_date, count(s.put_contracts + c.put_contracts) AS shared_strikes,
       count(*) - count(c.put_contracts) AS staged_only_strikes,
       count(*) - count(s.put_contracts) AS chain_only_strikes,
       count(*) FILTER (s.put_contracts <> c.put_contracts OR s.call_contracts <> c.call_contracts)
           AS differing_strikes,
       sum(s.put_contracts) / nullif(sum(s.call_contracts), 0) AS staged_pcr,
       sum(c.put_contracts) / nullif(sum(c.call_contracts), 0) AS chain_pcr
FROM pcr_by_strike s
FULL JOIN interest_snapshots c USING (symbol, trade_date, strike)
JOIN shared_days USING (symbol, trade_date)
GROUP BY ALL
