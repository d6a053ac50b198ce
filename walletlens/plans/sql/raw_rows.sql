-- The three raw ledgers as one table.
SELECT 'transactional' AS ledger, 1 AS pillar, * RENAME (transaction_id AS record_id) FROM transactional_ledger
UNION ALL BY NAME
SELECT 'trade' AS ledger, 2 AS pillar, * RENAME (instrument_id AS record_id, value_zar AS amount_zar) FROM trade_ledger
UNION ALL BY NAME
SELECT 'cross_border' AS ledger, 3 AS pillar, * RENAME (transaction_id AS record_id, value_zar AS amount_zar)
FROM cross_border_ledger
