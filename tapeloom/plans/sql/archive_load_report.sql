-- Besides the unpacked lines, this needs `report_faults`: the archives that are unreadable or lack a column.
-- uses: ingest_eod_archives
WITH fates AS (
    SELECT file_name, volume,
           CASE WHEN has_options IS NOT TRUE THEN 'unlisted'
                WHEN (option_type IN ('CE', 'PE')) IS NOT TRUE THEN 'non_option'
                WHEN expiry_date IS NULL THEN 'no_expiry'
                WHEN bool_or(option_type = 'CE') OVER expiry AND bool_or(option_type = 'PE') OVER expiry THEN 'used'
                ELSE 'one_sided' END AS fate
    FROM ingest_eod_archives LEFT JOIN listings USING (symbol)
    WINDOW expiry AS (PARTITION BY symbol, trade_date, expiry_date)
)
SELECT file_name, try_strptime(split_part(file_name, '_', 7), '%Y%m%d')::DATE AS trade_date,
       CASE WHEN file_name NOT LIKE '%.zip' THEN 'not_zip'
            WHEN trade_date IS NULL THEN 'bad_date'
            ELSE coalesce(fault, if(count(fate) = 0, 'empty', 'loaded')) END AS status,
       count(fate) AS line_count,
       count(*) FILTER (fate = 'unlisted') AS unlisted_lines,
       count(*) FILTER (fate = 'non_option') AS non_option_lines,
       count(*) FILTER (fate = 'no_expiry') AS no_expiry_lines,
       count(*) FILTER (fate = 'one_sided') AS one_sided_lines,
       count(*) FILTER (fate = 'used') AS used_lines,
       coalesce(sum(volume) FILTER (fate = 'used'), 0)::BIGINT AS used_volume
FROM eod_archives LEFT JOIN report_faults USING (file_name) LEFT JOIN fates USING (file_name)
GROUP BY file_name, fault
