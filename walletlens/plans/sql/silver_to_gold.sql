-- uses: silver_rows, fiscal_windows
WITH counted AS (
    SELECT s.*, fiscal_year, coalesce(amount_zar, 0) AS amount, status IN ('active', 'issued') AS is_open
    FROM silver_rows s JOIN fiscal_windows w
        ON s.entity_name = w.entity_name AND date BETWEEN window_start AND window_end
), payments AS (
    SELECT entity_name, fiscal_year, fsum(if(leg_type = 'collections', amount, 0)) AS collections,
           fsum(if(leg_type = 'supplier_payments', amount, 0)) AS supplier_payments
    FROM counted WHERE ledger = 'transactional' GROUP BY ALL
), trade AS (
    SELECT entity_name, fiscal_year,
           fsum(if(is_open AND direction = 'import' AND instrument_type = 'letters_of_credit', amount, 0))
               AS bank_trade_payables,
           fsum(if(is_open AND direction = 'export' AND instrument_type IN ('letters_of_credit', 'export_collections'),
                   amount, 0)) AS bank_trade_receivables
    FROM counted WHERE ledger = 'trade' GROUP BY ALL
), abroad AS (
    SELECT entity_name, fiscal_year, fsum(if(direction = 'inbound', amount, 0)) AS cross_border_inflows,
           fsum(if(direction = 'outbound', amount, 0)) AS cross_border_outflows,
           count(amount_zar) FILTER (direction = 'inbound') AS txn_count,
           count(DISTINCT counterparty_country) FILTER (direction = 'inbound') AS n_countries
    FROM counted WHERE ledger = 'cross_border' GROUP BY ALL
)
SELECT * FROM payments FULL JOIN trade USING (entity_name, fiscal_year)
FULL JOIN abroad USING (entity_name, fiscal_year)
