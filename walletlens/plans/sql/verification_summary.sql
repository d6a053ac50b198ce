-- uses: briefing_audit, answer_audit
SELECT note_id, heading, kind, count(stated_value) AS numeric_claims,
       count(stated_value) FILTER (verified) AS verified_claims,
       CASE WHEN numeric_claims = 0 THEN NULL WHEN verified_claims = numeric_claims THEN 'PASS' ELSE 'REVIEW' END
           AS verdict,
       NOT any_value(verified) FILTER (claim_type = 'tier') AS tier_mismatch
FROM (SELECT 'briefing' AS kind, * FROM briefing_audit UNION ALL BY NAME SELECT 'answers' AS kind, * FROM answer_audit)
GROUP BY note_id, heading, kind
