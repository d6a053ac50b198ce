-- uses: raw_rows
SELECT ledger, record_id, count(*) AS occurrences, count(*) - 1 AS surplus, count(DISTINCT r) AS distinct_rows,
       count(DISTINCT entity_id) AS entity_ids, if(distinct_rows = 1, 'exact_repeat', 'reused') AS reuse_kind
FROM raw_rows r
GROUP BY ledger, record_id
HAVING count(*) > 1
