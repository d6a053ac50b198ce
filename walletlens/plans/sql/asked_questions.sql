-- The open-ended questions with their words and theme.
-- uses: label_question_intents
SELECT source, question_id, lower(coalesce(text, '')) AS lowered, regexp_extract_all(lowered, '\pL+') AS words,
       CASE WHEN regexp_matches(lowered, 'data gap|missing|blind spot') THEN 'data_gaps'
            WHEN regexp_matches(lowered, 'reliab|trust|confiden|literal|benchmark') THEN 'reliability'
            WHEN regexp_matches(lowered, 'anomal|issue|flag|weird|wrong|surpris') THEN 'anomalies'
            WHEN regexp_matches(lowered, 'priorit|opportunit|lead with|pitch|recommend|which pillar')
            THEN 'priorities' ELSE 'overview' END AS theme
FROM (SELECT 'open' AS source, question_id, text FROM open_questions
      UNION ALL
      SELECT 'banker', question_id, text FROM banker_questions JOIN label_question_intents USING (question_id)
      WHERE intent = 'unmatched')
