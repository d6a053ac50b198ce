-- The clients that each ranking question lists, without the wording.
-- uses: label_question_intents, predicted_opportunities
SELECT question_id, position, ranked.entity_name, total_gap_zar_m, predicted_share_pct
FROM label_question_intents
JOIN (SELECT *, row_number() OVER (ORDER BY total_gap_zar_m DESC, entity_name) AS position
      FROM predicted_opportunities) AS ranked ON intent = 'top' AND position <= top_n
