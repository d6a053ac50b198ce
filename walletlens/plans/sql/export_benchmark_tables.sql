-- uses: wallet_model, wallet_model_multiyear, anomaly_findings, opportunity_ranking
WITH ranks AS (
    SELECT entity_id, entity_name, sector, opportunity_rank, top_down_reliability AS tier FROM opportunity_ranking
), exported AS (
    SELECT 'wallet_model' AS export_name, opportunity_rank AS row_no, wallet_model.*
    FROM wallet_model JOIN ranks USING (entity_id, entity_name, sector)
    UNION ALL BY NAME
    SELECT 'wallet_model_multiyear' AS export_name, row_number() OVER (ORDER BY entity_name, fiscal_year) AS row_no, *
    FROM wallet_model_multiyear
    UNION ALL BY NAME
    SELECT 'wallet_anomalies' AS export_name, anomaly_findings.*, row_number() OVER (ORDER BY list_position(
               ['proxy_breakdown', 'wallet_unavailable', 'reliability_insufficient', 'scale_mismatch_low_reliability',
                'moderate', 'low'], if(rule LIKE 'statistical%', tier, rule)), pillar, opportunity_rank) AS row_no
    FROM anomaly_findings JOIN ranks USING (entity_id, entity_name, sector)
)
SELECT export_name, row_no, entity_id, entity_name, sector, fiscal_year, currency, top_down_reliability, partial_window,
       share_pct_pillar1, gap_zar_m_pillar1, share_pct_pillar2, gap_zar_m_pillar2, share_pct_pillar3, gap_zar_m_pillar3,
       blended_share_pct, total_gap_zar_m, pillar, rule, observed, baseline
FROM exported
