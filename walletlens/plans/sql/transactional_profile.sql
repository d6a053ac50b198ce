-- uses: ledger_profiles
SELECT * EXCLUDE (ledger)
FROM (FROM ledger_profiles WHERE ledger = 'transactional')
POSITIONAL JOIN (
    SELECT count(*) AS reused_ids, coalesce(sum(n), 0)::BIGINT AS reused_id_rows
    FROM (SELECT count(*) AS n FROM transactional_ledger GROUP BY transaction_id HAVING n > 1)
)
POSITIONAL JOIN (
    SELECT count(*) FILTER (direction NOT IN ('inbound', 'outbound')) AS invalid_directions,
           count(*) FILTER (leg_type NOT IN ('collections', 'supplier_payments', 'intercompany_sweeps', 'tax',
               'payroll'))
               AS invalid_leg_types,
           count(*) FILTER (channel NOT IN ('EFT', 'SWIFT', 'Internal Transfer', 'RTC', 'Debit Order'))
               AS invalid_channels,
           count(*) FILTER (upper(currency) IS DISTINCT FROM 'ZAR') AS foreign_currency_rows,
           CASE WHEN foreign_currency_rows > 0 THEN 'foreign_present'
                WHEN count(DISTINCT currency) > 1 THEN 'casing_defect' ELSE 'consistent' END AS currency_verdict
    FROM transactional_ledger
)
