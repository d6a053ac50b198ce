-- uses: client_figures, wallet_pillars
SELECT entity_id, entity_name, sector, fiscal_year, data_vintage_flag, currency,
       CASE WHEN a.wallet_zar_m IS NULL THEN 'insufficient' WHEN currency = 'ZAR' THEN 'moderate' ELSE 'low' END
           AS top_down_reliability,
       a.internal_zar_m AS internal_pillar1_zar_m, a.wallet_zar_m AS total_wallet_pillar1_zar_m,
       a.share_pct AS share_pct_pillar1, a.gap_zar_m AS gap_zar_m_pillar1, a.gap_flag AS gap_flag_pillar1,
       b.internal_zar_m AS internal_pillar2_zar_m, b.wallet_zar_m AS total_wallet_pillar2_zar_m,
       b.share_pct AS share_pct_pillar2, b.gap_zar_m AS gap_zar_m_pillar2, b.gap_flag AS gap_flag_pillar2,
       c.internal_zar_m AS internal_pillar3_zar_m, c.wallet_zar_m AS total_wallet_pillar3_zar_m,
       c.share_pct AS share_pct_pillar3, c.gap_zar_m AS gap_zar_m_pillar3, c.gap_flag AS gap_flag_pillar3,
       cost_of_sales_zar_millions IS NULL AS pillar1_revenue_only,
       folder IS NOT NULL AND foreign_revenue_pct IS NOT NULL AS pillar3_estimated,
       a.internal_zar_m + b.internal_zar_m + c.internal_zar_m AS total_internal_zar_m,
       if(a.wallet_zar_m IS NULL, NULL, list_sum([a.wallet_zar_m, b.wallet_zar_m, c.wallet_zar_m]))
           AS total_wallet_zar_m,
       round_even(total_internal_zar_m / nullif(total_wallet_zar_m, 0) * 100 * 10, 0) / 10 AS blended_share_pct,
       round_even((total_wallet_zar_m - total_internal_zar_m) * 10, 0) / 10 AS total_gap_zar_m
FROM client_figures
JOIN (FROM wallet_pillars WHERE pillar = 1) a USING (entity_id, entity_name, sector)
JOIN (FROM wallet_pillars WHERE pillar = 2) b USING (entity_id, entity_name, sector)
JOIN (FROM wallet_pillars WHERE pillar = 3) c USING (entity_id, entity_name, sector)
