-- uses: raw_rows
WITH categories(ledger, column_name, allowed) AS (VALUES
    ('transactional', 'direction', ['inbound', 'outbound']),
    ('transactional', 'leg_type', ['collections', 'supplier_payments', 'intercompany_sweeps', 'tax', 'payroll']),
    ('transactional', 'channel', ['EFT', 'SWIFT', 'Internal Transfer', 'RTC', 'Debit Order']),
    ('transactional', 'currency', NULL),
    ('cross_border', 'direction', ['inbound', 'outbound']),
    ('cross_border', 'corridor_type', ['intercompany', 'trade', 'other']),
    ('cross_border', 'currency_pair', NULL),
    ('trade', 'direction', ['export', 'import']),
    ('trade', 'instrument_type', ['letters_of_credit', 'export_collections', 'guarantees']),
    ('trade', 'status', ['issued', 'settled', 'active', 'expired'])
), cells AS (
    SELECT ledger, column_name, category_value
    FROM raw_rows UNPIVOT INCLUDE NULLS (category_value FOR column_name IN (
        direction, leg_type, channel, currency, corridor_type, currency_pair, instrument_type, status))
)
SELECT ledger, column_name, category_value, count(*) AS row_count,
       CASE WHEN category_value IS NULL THEN 'missing' WHEN allowed IS NULL THEN 'unchecked'
            WHEN list_contains(allowed, category_value) THEN 'valid' ELSE 'invalid' END AS verdict
FROM cells JOIN categories USING (ledger, column_name)
GROUP BY ALL
