-- The call and put objects of the usable chain responses that have any documented field.
WITH items AS (
    SELECT response_id, run_date, symbol, coalesce(chain ->> '$.records.expiryDates[0]', 'N/A') AS front_expiry,
           unnest(json_extract(chain, '$.records.data[*]')) AS item,
           generate_subscripts(json_extract(chain, '$.records.data[*]'), 1) AS item_no
    FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS chain FROM option_chains WHERE http_status = 200)
)
SELECT response_id, run_date, symbol, front_expiry, item_no, option_type, item ->> 'expiryDate' AS listed_under,
       CASE WHEN regexp_full_match(quote ->> 'strikePrice', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN (quote ->> 'strikePrice')::DOUBLE END AS strike,
       quote ->> 'expiryDate' AS expiry_text,
       (quote ->> 'openInterest')::BIGINT AS interest, (quote ->> 'totalTradedVolume')::BIGINT AS traded
FROM (SELECT *, unnest(['CE', 'PE']) AS option_type, unnest(json_extract(item, ['$.CE', '$.PE'])) AS quote FROM items)
WHERE (quote ->> 'strikePrice') IS NOT NULL OR expiry_text IS NOT NULL OR interest IS NOT NULL OR traded IS NOT NULL
