-- uses: silver_to_gold, financial_panel
WITH shares AS (
    SELECT *, collections / nullif(revenue_zar_m * 1e6, 0) AS of_revenue,
           supplier_payments / nullif(cost_of_sales_zar_m * 1e6, 0) AS of_cost,
           bank_trade_receivables / nullif(trade_receivables_zar_m * 1e6, 0) AS of_receivables,
           bank_trade_payables / nullif(trade_payables_zar_m * 1e6, 0) AS of_payables,
           cross_border_inflows / nullif(revenue_zar_m * 1e6 * foreign_revenue_pct / 100, 0) AS of_foreign
    FROM silver_to_gold JOIN financial_panel USING (entity_name, fiscal_year)
    WHERE NOT backfilled
)
SELECT unnest(['transactional_revenue', 'transactional_cost']) AS target, entity_name, fiscal_year, 1 AS pillar,
       collections AS x1, supplier_payments AS x2, NULL::DOUBLE AS x3, unnest([of_revenue, of_cost]) AS label
FROM shares WHERE of_revenue IS NOT NULL AND of_cost IS NOT NULL
UNION ALL
SELECT unnest(['trade_receivables', 'trade_payables']), entity_name, fiscal_year, 2,
       bank_trade_receivables, bank_trade_payables, NULL, unnest([of_receivables, of_payables])
FROM shares WHERE of_receivables IS NOT NULL AND of_payables IS NOT NULL
UNION ALL
SELECT 'fx_foreign_revenue', entity_name, fiscal_year, 3, ln(greatest(cross_border_inflows, 1)),
       ln(greatest(txn_count, 1)), ln(greatest(n_countries, 1)), ln(of_foreign)
FROM shares WHERE of_foreign > 0
