-- The anomalies without their wording.
-- uses: wallet_model, wallet_pillars
WITH blended AS (
    SELECT *, quantile_cont(total_gap_zar_m, 0.75) OVER () AS large_gap, avg(blended_share_pct) OVER tier AS tier_mean,
           (blended_share_pct - tier_mean) / nullif(stddev_samp(blended_share_pct) OVER tier, 0) AS z
    FROM wallet_model WINDOW tier AS (PARTITION BY top_down_reliability)
)
SELECT entity_id, entity_name, sector, pillar::VARCHAR AS pillar,
       if(gap_flag = 'unavailable', 'wallet_unavailable', 'proxy_breakdown') AS rule,
       internal_zar_m AS observed, wallet_zar_m AS baseline, NULL::DOUBLE AS z_score
FROM wallet_pillars WHERE gap_flag IS NOT NULL
UNION ALL
SELECT entity_id, entity_name, sector, 'blended', 'reliability_insufficient', NULL, NULL, NULL
FROM blended WHERE top_down_reliability = 'insufficient'
UNION ALL
SELECT entity_id, entity_name, sector, 'blended', 'scale_mismatch_low_reliability', total_gap_zar_m, large_gap, NULL
FROM blended WHERE top_down_reliability = 'low' AND total_gap_zar_m >= large_gap
UNION ALL
SELECT entity_id, entity_name, sector, 'blended', if(z > 0, 'statistical_outlier_high', 'statistical_outlier_low'),
       blended_share_pct, tier_mean, z
FROM blended WHERE abs(z) > 1.5
