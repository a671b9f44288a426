-- uses: listed_legs
SELECT trade_date, grain, CASE WHEN grain = 'sector' THEN sector END AS sector, count(DISTINCT symbol) AS symbol_count,
       sum(if(option_type = 'PE', open_interest, 0))::BIGINT AS put_interest,
       sum(if(option_type = 'CE', open_interest, 0))::BIGINT AS call_interest,
       sum(if(option_type = 'PE', volume, 0))::BIGINT AS put_volume,
       sum(if(option_type = 'CE', volume, 0))::BIGINT AS call_volume,
       put_interest / nullif(call_interest, 0) AS interest_pcr, put_volume / nullif(call_volume, 0) AS volume_pcr
FROM (SELECT *, unnest(['sector', 'market']) AS grain FROM listed_legs)
GROUP BY 1, 2, 3
