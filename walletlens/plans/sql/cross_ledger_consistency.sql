-- uses: raw_rows
WITH pairs AS (
    SELECT entity_id, entity_name, sector, list(DISTINCT ledger) AS ledgers FROM raw_rows GROUP BY ALL
), ids AS (
    SELECT entity_id, flatten(list(ledgers)) AS ledgers, min(len(ledgers)) = 3 AS agree, count(*) AS pair_count
    FROM pairs GROUP BY entity_id
), judged AS (
    SELECT *, [name FOR name IN ['transactional', 'cross_border', 'trade'] IF NOT list_contains(ledgers, name)]
               AS absent
    FROM ids
)
SELECT entity_id, CASE WHEN len(absent) > 0 THEN 'missing' WHEN agree THEN 'match' ELSE 'differs' END AS status,
       nullif(array_to_string(absent, ', '), '') AS missing_from, pair_count
FROM judged
