WITH declared AS (
    SELECT 'transactional' AS ledger, column_name, column_type FROM (DESCRIBE transactional_ledger)
    UNION ALL
    SELECT 'trade', column_name, column_type FROM (DESCRIBE trade_ledger)
    UNION ALL
    SELECT 'cross_border', column_name, column_type FROM (DESCRIBE cross_border_ledger)
), texts AS (
    SELECT 'transactional' AS ledger, COLUMNS(*)::VARCHAR FROM transactional_ledger
    UNION ALL BY NAME
    SELECT 'trade' AS ledger, COLUMNS(*)::VARCHAR FROM trade_ledger
    UNION ALL BY NAME
    SELECT 'cross_border' AS ledger, COLUMNS(*)::VARCHAR FROM cross_border_ledger
), cells AS (
    SELECT *, true AS is_cell FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ledger))))
)
SELECT ledger, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       count(is_cell) AS row_count, count(is_cell) - count(cell) AS null_count,
       round_even(null_count / nullif(row_count, 0) * 100 * 100, 0) / 100 AS null_pct,
       count(*) FILTER (regexp_full_match(cell, '[\s\x0b\x85\pZ]*')) AS blank_count
FROM declared LEFT JOIN cells USING (ledger, column_name)
GROUP BY ledger, column_name, column_type
