-- uses: silver_to_gold, pillar_spend_wide
WITH names AS (
    SELECT entity_name, [word FOR word IN regexp_split_to_array(lower(entity_name), '[\s\x0b\x85\pZ]+') IF word NOT IN (
        'the', 'group', 'holdings', 'plc', 'capital', 'corporation', 'banking', 'pharmacare', 'ltd', 'limited')]
            AS words
    FROM (SELECT entity_name FROM silver_to_gold
          UNION SELECT entity_name FROM pillar_spend_wide WHERE NOT EXISTS (FROM silver_to_gold))
), texts AS (
    SELECT question_id, lower(text) AS lowered, regexp_extract_all(lower(text), '[a-z]+') AS tokens
    FROM banker_questions
)
SELECT question_id, first(entity_name ORDER BY len(entity_name) DESC, entity_name) AS entity_name
FROM texts LEFT JOIN names ON contains(lowered, lower(entity_name)) OR list_has_any(words, tokens)
GROUP BY question_id
