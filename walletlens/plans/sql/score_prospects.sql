-- uses: scored_activity
SELECT prospect_id, target, entity_name, pillar, internal_zar, predicted_share_pct, predicted_total_wallet_zar_m,
       predicted_gap_zar_m
FROM scored_activity WHERE prospect_id IS NOT NULL AND alpha = 0.001 AND l1_ratio = 0.5
