-- uses: opportunity_ranking
SELECT sector, count(*) AS model_rows, count(*) FILTER (actionable) AS actionable_rows,
       coalesce(sum(total_internal_zar_m) FILTER (actionable), 0) AS internal_zar_m,
       coalesce(sum(total_wallet_zar_m) FILTER (actionable), 0) AS wallet_zar_m,
       coalesce(sum(total_gap_zar_m) FILTER (actionable), 0) AS gap_zar_m,
       internal_zar_m / nullif(wallet_zar_m, 0) * 100 AS share_pct,
       arg_min(entity_name, opportunity_rank) FILTER (actionable) AS top_client
FROM (SELECT *, top_down_reliability = 'moderate' AS actionable FROM opportunity_ranking)
GROUP BY ROLLUP (sector)
