-- The triaged anomalies without their wording.
-- uses: wallet_model, anomaly_findings, opportunity_ranking
WITH peers AS (
    SELECT *, count(*) OVER tier AS tier_rows, stddev_samp(blended_share_pct) OVER tier AS tier_deviation
    FROM wallet_model WINDOW tier AS (PARTITION BY top_down_reliability)
)
SELECT entity_id, entity_name, sector, pillar, rule,
       CASE rule WHEN 'statistical_outlier_high' THEN 'finding' WHEN 'wallet_unavailable' THEN 'research_gap'
                 ELSE 'limitation' END AS category,
       opportunity_rank, peers.top_down_reliability, observed, baseline,
       CASE pillar WHEN '1' THEN share_pct_pillar1 WHEN '2' THEN share_pct_pillar2 WHEN '3' THEN share_pct_pillar3
                   ELSE peers.blended_share_pct END AS share_pct,
       if(rule LIKE 'statistical%', tier_rows, NULL) AS peer_count,
       if(rule LIKE 'statistical%', tier_deviation, NULL) AS peer_std_pct
FROM anomaly_findings
JOIN peers USING (entity_id, entity_name, sector)
JOIN opportunity_ranking USING (entity_id, entity_name, sector)
