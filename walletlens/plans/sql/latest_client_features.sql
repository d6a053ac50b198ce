-- uses: silver_to_gold
WITH per_pillar AS (
    SELECT 1 AS pillar, entity_name, fiscal_year, collections, supplier_payments
    FROM silver_to_gold WHERE collections IS NOT NULL
    UNION ALL BY NAME
    SELECT 2 AS pillar, entity_name, fiscal_year, bank_trade_payables, bank_trade_receivables
    FROM silver_to_gold WHERE bank_trade_payables IS NOT NULL
    UNION ALL BY NAME
    SELECT 3 AS pillar, entity_name, fiscal_year, cross_border_inflows, cross_border_outflows, txn_count, n_countries
    FROM silver_to_gold WHERE txn_count IS NOT NULL
)
SELECT * FROM per_pillar QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY entity_name, pillar)
