-- uses: ledger_profiles
SELECT * EXCLUDE (ledger)
FROM (FROM ledger_profiles WHERE ledger = 'trade')
POSITIONAL JOIN (
    SELECT count(*) - count(DISTINCT instrument_id) AS surplus_ids,
           count(*) FILTER (tenor_days <= 0) AS nonpositive_tenors,
           count(*) FILTER (tenor_days > 3650) AS extreme_tenors,
           max(tenor_days) AS max_tenor_days,
           count(*) FILTER (date - DATE '2026-06-30' + tenor_days > 0) AS maturing_after_span,
           count(*) FILTER (direction NOT IN ('export', 'import')) AS invalid_directions,
           count(*) FILTER (instrument_type NOT IN ('letters_of_credit', 'export_collections', 'guarantees'))
               AS invalid_instrument_types,
           count(*) FILTER (status NOT IN ('issued', 'settled', 'active', 'expired')) AS invalid_statuses
    FROM trade_ledger
)
