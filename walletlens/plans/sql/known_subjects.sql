-- The clients and sectors that a question may name.
-- uses: silver_to_gold, pillar_spend_wide
SELECT *, regexp_extract_all(lower(subject), '\pL+') AS name_words
FROM (SELECT 'client' AS scope, entity_name AS subject FROM silver_to_gold
      UNION SELECT 'sector', sector FROM pillar_spend_wide)
