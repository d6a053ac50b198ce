-- Every gold row and every prospect, scored for each target that it can feed at every grid point.
-- uses: silver_to_gold, elastic_net_models
WITH activity AS (
    SELECT * FROM silver_to_gold
    UNION ALL BY NAME
    SELECT prospect_id, entity_name, collections, supplier_payments, cross_border_inflows,
           trade_receivables AS bank_trade_receivables, trade_payables AS bank_trade_payables,
           coalesce(txn_count, (SELECT median(txn_count) FROM silver_to_gold)) AS txn_count,
           coalesce(n_countries, (SELECT median(n_countries) FROM silver_to_gold)) AS n_countries
    FROM prospects
), cases AS (
    SELECT *, unnest(['transactional_revenue', 'transactional_cost']) AS target, 1 AS pillar,
           [collections, supplier_payments] AS x, unnest([collections, supplier_payments]) AS internal_zar
    FROM activity WHERE collections + supplier_payments IS NOT NULL
    UNION ALL
    SELECT *, unnest(['trade_receivables', 'trade_payables']), 2,
           [bank_trade_receivables, bank_trade_payables], unnest([bank_trade_receivables, bank_trade_payables])
    FROM activity WHERE bank_trade_receivables + bank_trade_payables IS NOT NULL
    UNION ALL
    SELECT *, 'fx_foreign_revenue', 3,
           [ln(greatest(v, 1)) FOR v IN [cross_border_inflows, txn_count, n_countries]], cross_border_inflows
    FROM activity WHERE cross_border_inflows IS NOT NULL
), predicted AS (
    SELECT *, intercept + list_sum([weights[j] * (x[j] - means[j]) / scales[j] FOR j IN [1, 2, 3]]) AS response,
           if(pillar = 3, exp(response), response) AS share
    FROM cases JOIN elastic_net_models USING (target) WHERE held_out IS NULL
)
SELECT prospect_id, entity_name, target, fiscal_year, pillar, internal_zar, share * 100 AS predicted_share_pct,
       if(share > 0, internal_zar / share / 1e6, NULL) AS predicted_total_wallet_zar_m,
       predicted_total_wallet_zar_m - internal_zar / 1e6 AS predicted_gap_zar_m, alpha, l1_ratio, x, scales
FROM predicted
