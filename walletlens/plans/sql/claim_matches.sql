-- Every claim, compared with every fact of its type.
-- uses: note_claims, client_fact_pool
SELECT c.*, count(fact) > 0 AS of_anyone, count(*) FILTER (entity_name = heading) > 0 AS of_client,
       count(*) FILTER (fact = 'blended_share_pct') > 0 AS is_blended_share
FROM note_claims c
LEFT JOIN client_fact_pool f ON f.claim_type = c.claim_type AND if(fact_value = 0, abs(stated_value) < 1e-6,
    abs(stated_value - fact_value) / abs(fact_value) <= 0.015 OR abs(stated_value - fact_value) <= 0.5)
GROUP BY ALL
