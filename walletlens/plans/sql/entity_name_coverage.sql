-- uses: raw_rows, confirmed_names, loose_names
WITH seen AS (
    SELECT DISTINCT ledger, entity_name, true AS is_seen FROM raw_rows WHERE entity_name IS NOT NULL
), expected AS (
    SELECT unnest(['transactional', 'trade', 'cross_border']) AS ledger, entity_name, true AS is_confirmed
    FROM confirmed_names
), nearest AS (
    SELECT loose, min(entity_name) AS near FROM confirmed_names JOIN loose_names USING (entity_name) GROUP BY loose
)
SELECT ledger, entity_name,
       CASE WHEN is_seen AND is_confirmed THEN 'matched' WHEN is_seen THEN 'extra' ELSE 'missing' END AS status,
       if(status = 'extra', near, NULL) AS near_match
FROM (SELECT * FROM seen FULL JOIN expected USING (ledger, entity_name))
JOIN loose_names USING (entity_name) LEFT JOIN nearest USING (loose)
