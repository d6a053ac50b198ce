-- The client summary without its narrative.
-- uses: lead_targets, client_benchmarks, note_sections
WITH notes AS (
    SELECT heading AS entity_name, arg_max(body, note_id) AS body FROM note_sections WHERE kind = 'briefing'
    GROUP BY heading
)
SELECT entity_name, lead_target, lead_gap_zar_m, entity_id IS NOT NULL AS has_benchmark, top_down_reliability,
       share_pct_pillar1, if(share_pct_pillar1 IS NULL, NULL, gap_zar_m_pillar1) AS gap_zar_m_pillar1,
       share_pct_pillar2, if(share_pct_pillar2 IS NULL, NULL, gap_zar_m_pillar2) AS gap_zar_m_pillar2,
       share_pct_pillar3, if(share_pct_pillar3 IS NULL, NULL, gap_zar_m_pillar3) AS gap_zar_m_pillar3,
       blended_share_pct, if(blended_share_pct IS NULL, NULL, total_gap_zar_m) AS total_gap_zar_m,
       if(has_benchmark, body, NULL) AS briefing_note
FROM lead_targets LEFT JOIN client_benchmarks USING (entity_name) LEFT JOIN notes USING (entity_name)
WHERE outcome != 'no_data'
