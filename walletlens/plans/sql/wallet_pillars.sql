-- uses: client_figures
SELECT entity_id, entity_name, sector, pillar, [pillar1_zar, pillar2_zar, pillar3_zar][pillar] / 1e6 AS internal_zar_m,
       CASE pillar
           WHEN 1 THEN revenue_zar_millions + coalesce(cost_of_sales_zar_millions, 0)
           WHEN 2 THEN list_sum([inventory_zar_millions, trade_receivables_zar_millions, trade_payables_zar_millions])
           ELSE revenue_zar_millions * (foreign_revenue_pct / 100) END AS wallet_zar_m,
       round_even(internal_zar_m / nullif(wallet_zar_m, 0) * 100 * 10, 0) / 10 AS share_pct,
       round_even((wallet_zar_m - internal_zar_m) * 10, 0) / 10 AS gap_zar_m,
       CASE WHEN wallet_zar_m IS NULL THEN 'unavailable' WHEN gap_zar_m < 0 THEN 'exceeds_proxy' END AS gap_flag
FROM (SELECT *, unnest([1, 2, 3]) AS pillar FROM client_figures)
