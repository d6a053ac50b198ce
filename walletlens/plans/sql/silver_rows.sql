-- uses: raw_rows
SELECT ledger, record_id, entity_id, entity_name, sector, date, direction, amount_zar, leg_type,
       upper(currency) AS currency, channel, currency_pair, counterparty_country, corridor_type, instrument_type,
       tenor_days, commodity_or_contract_type, status, beneficiary_name, reference
FROM (SELECT DISTINCT * FROM raw_rows)
