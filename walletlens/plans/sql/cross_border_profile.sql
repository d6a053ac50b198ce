-- uses: ledger_profiles
SELECT * EXCLUDE (ledger)
FROM (FROM ledger_profiles WHERE ledger = 'cross_border')
POSITIONAL JOIN (
    SELECT count(*) - count(DISTINCT transaction_id) AS surplus_ids,
           count(*) FILTER (direction NOT IN ('inbound', 'outbound')) AS invalid_directions,
           count(*) FILTER (corridor_type NOT IN ('intercompany', 'trade', 'other')) AS invalid_corridors,
           count(DISTINCT currency_pair) AS currency_pairs,
           count(*) - count(counterparty_country) AS null_countries,
           count(*) FILTER (regexp_full_match(counterparty_country, '[\s\x0b\x85\pZ]*')) AS blank_countries
    FROM cross_border_ledger
)
