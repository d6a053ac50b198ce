-- uses: claim_matches, note_sections, client_benchmarks
WITH audited AS (
    SELECT note_id, heading, claim_type, claim_no, stated_value, NULL AS stated_tier, NULL AS actual_tier,
           CASE WHEN of_client THEN 'client' WHEN is_blended_share THEN 'portfolio' ELSE 'none' END AS match_scope
    FROM claim_matches JOIN client_benchmarks ON entity_name = heading WHERE kind = 'briefing'
    UNION ALL
    SELECT note_id, heading, 'tier', 1, NULL,
           lower(regexp_extract(body, 'Reliability:[\s\x0b\x85\pZ]*([A-Za-z]+)', 1)) AS tier, top_down_reliability,
           if(tier = top_down_reliability, 'client', 'none')
    FROM note_sections JOIN client_benchmarks ON entity_name = heading WHERE kind = 'briefing' AND tier != ''
)
SELECT * EXCLUDE (match_scope), match_scope != 'none' AS verified, match_scope FROM audited
