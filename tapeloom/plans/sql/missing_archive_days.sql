WITH landed AS (
    SELECT split_part(fields[9], '.', 1) AS series, try_strptime(fields[7], '%Y%m%d')::DATE AS report_date
    FROM (SELECT string_split(file_name, '_') AS fields FROM eod_archives WHERE ends_with(file_name, '.zip'))
    WHERE len(fields) >= 9 AND length(fields[7]) = 8 AND report_date IS NOT NULL
), expected AS (
    SELECT series, last_stored,
           last_stored + unnest(generate_series(1, DATE '2025-05-02' - last_stored))::INT AS report_date
    FROM (
        SELECT DISTINCT series, (SELECT coalesce(max(trade_date), DATE '2020-01-01') FROM option_legs) AS last_stored
        FROM landed
    )
)
SELECT series, report_date AS missing_date, last_stored
FROM expected ANTI JOIN landed USING (series, report_date)
WHERE isodow(report_date) <= 5
