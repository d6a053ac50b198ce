-- The answers to the questions without their wording.
-- uses: label_question_intents, predicted_opportunities, explain_gap, benchmark_reliability
-- uses: client_anomaly_digest, recommend_pillar
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_gap_zar_m DESC, entity_name) AS place FROM predicted_opportunities
), tops AS (
    SELECT top_n, string_agg(entity_name, '; ' ORDER BY place) AS top_names, sum(total_gap_zar_m) AS top_gap
    FROM (SELECT DISTINCT top_n FROM label_question_intents) JOIN ranked ON place <= top_n GROUP BY top_n
)
SELECT question_id, intent, entity_name, intent = 'unmatched' AS escalate,
       CASE WHEN intent = 'top' THEN top_names WHEN intent IN ('prediction', 'explain') THEN largest_target
            WHEN intent IN ('reliability', 'summary') THEN top_down_reliability WHEN intent = 'anomalies' THEN anomalies
            WHEN intent = 'recommend' THEN pillar::VARCHAR END AS finding,
       CASE WHEN intent = 'top' THEN top_gap WHEN intent = 'prediction' THEN largest_gap_zar_m
            WHEN intent IN ('explain', 'summary') THEN total_gap_zar_m
            WHEN intent = 'recommend' THEN predicted_gap_zar_m END AS amount_zar_m
FROM label_question_intents
LEFT JOIN tops USING (top_n)
LEFT JOIN explain_gap USING (entity_name)
LEFT JOIN benchmark_reliability USING (entity_name)
LEFT JOIN client_anomaly_digest USING (entity_name)
LEFT JOIN recommend_pillar USING (entity_name)
