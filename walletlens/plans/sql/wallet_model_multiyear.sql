-- uses: financial_panel, fiscal_pillar_spend
WITH flows AS (
    SELECT entity_name, fiscal_year, partial_window, list(internal_spend_zar / 1e6 ORDER BY pillar) AS flow
    FROM fiscal_pillar_spend GROUP BY ALL
)
SELECT entity_name, fiscal_year, currency,
       CASE WHEN revenue_zar_m IS NULL THEN 'insufficient' WHEN currency = 'ZAR' THEN 'moderate' ELSE 'low' END
           AS top_down_reliability,
       partial_window,
       flow[1] AS internal_pillar1_zar_m,
       revenue_zar_m + coalesce(cost_of_sales_zar_m, 0) AS total_wallet_pillar1_zar_m,
       round_even(flow[1] / nullif(total_wallet_pillar1_zar_m, 0) * 100 * 100, 0) / 100 AS share_pct_pillar1,
       round_even((total_wallet_pillar1_zar_m - flow[1]) * 10, 0) / 10 AS gap_zar_m_pillar1,
       flow[2] AS internal_pillar2_zar_m,
       list_sum([inventory_zar_m, trade_receivables_zar_m, trade_payables_zar_m]) AS total_wallet_pillar2_zar_m,
       round_even(flow[2] / nullif(total_wallet_pillar2_zar_m, 0) * 100 * 100, 0) / 100 AS share_pct_pillar2,
       round_even((total_wallet_pillar2_zar_m - flow[2]) * 10, 0) / 10 AS gap_zar_m_pillar2,
       flow[3] AS internal_pillar3_zar_m, revenue_zar_m * (foreign_revenue_pct / 100) AS total_wallet_pillar3_zar_m,
       round_even(flow[3] / nullif(total_wallet_pillar3_zar_m, 0) * 100 * 100, 0) / 100 AS share_pct_pillar3,
       round_even((total_wallet_pillar3_zar_m - flow[3]) * 10, 0) / 10 AS gap_zar_m_pillar3,
       cost_of_sales_zar_m IS NULL AS pillar1_revenue_only, foreign_revenue_pct IS NOT NULL AS pillar3_estimated,
       coalesce(total_wallet_pillar3_zar_m = 0, false) AS zero_wallet_flag_pillar3
FROM financial_panel JOIN flows USING (entity_name, fiscal_year)
