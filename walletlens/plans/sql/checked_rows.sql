-- Every raw row with the checks that it fails.
-- uses: raw_rows
SELECT *, concat_ws(',',
    if(amount_zar > 0, NULL, 'amount'),
    if(ledger != 'transactional' OR channel IN ('EFT', 'SWIFT', 'Internal Transfer', 'RTC', 'Debit Order'), NULL,
        'channel'),
    if(ledger != 'cross_border' OR corridor_type IN ('intercompany', 'trade', 'other'), NULL, 'corridor_type'),
    if(ledger != 'transactional' OR upper(currency) = 'ZAR', NULL, 'currency'),
    if(date BETWEEN DATE '2023-07-01' AND DATE '2026-06-30', NULL, 'date'),
    if(if(ledger = 'trade', direction IN ('export', 'import'), direction IN ('inbound', 'outbound')), NULL,
        'direction'),
    if(entity_name IS NOT NULL, NULL, 'entity_name'),
    if(ledger != 'trade' OR instrument_type IN ('letters_of_credit', 'export_collections', 'guarantees'),
       NULL, 'instrument_type'),
    if(ledger != 'transactional' OR leg_type IN ('collections', 'supplier_payments', 'intercompany_sweeps', 'tax',
        'payroll'),
       NULL, 'leg_type'),
    if(sector IS NOT NULL, NULL, 'sector'),
    if(ledger != 'trade' OR status IN ('issued', 'settled', 'active', 'expired'), NULL, 'status'),
    if(ledger != 'trade' OR tenor_days BETWEEN 1 AND 3650, NULL, 'tenor_days')) AS reasons
FROM raw_rows
