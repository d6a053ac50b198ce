-- uses: score_portfolio, lead_targets, pillar_spend_wide
SELECT entity_name, total_gap_zar_m, lead_target AS largest_target, lead_gap_zar_m AS largest_gap_zar_m,
       lead_share_pct AS largest_share_pct, entity_name IN (SELECT entity_name FROM pillar_spend_wide) AS has_benchmark
FROM (SELECT entity_name, sum(predicted_gap_zar_m) AS total_gap_zar_m FROM score_portfolio GROUP BY entity_name)
JOIN lead_targets USING (entity_name)
