-- The checks that the profiles of all three ledgers share.
-- uses: raw_rows, confirmed_names
SELECT ledger, count(record_id) AS row_count, min(date) AS min_date, max(date) AS max_date,
       count(*) FILTER (date < DATE '2023-07-01' OR date > DATE '2026-06-30') AS rows_outside_span,
       count(record_id) - count(DISTINCT r) FILTER (record_id IS NOT NULL) AS duplicate_rows,
       ledger NOT IN (
           SELECT ledger FROM raw_rows GROUP BY ledger, entity_id HAVING count(DISTINCT entity_name) > 1
           UNION
           SELECT ledger FROM raw_rows WHERE entity_name IS NOT NULL
           GROUP BY ledger, entity_name HAVING count(DISTINCT entity_id) > 1
       ) AS ids_match_names,
       count(DISTINCT entity_name) FILTER (entity_name NOT IN (FROM confirmed_names)) AS unconfirmed_names,
       count(*) FILTER (amount_zar <= 0) AS nonpositive_amounts
FROM (VALUES ('transactional'), ('trade'), ('cross_border')) ledgers(ledger) LEFT JOIN raw_rows r USING (ledger)
GROUP BY ledger
