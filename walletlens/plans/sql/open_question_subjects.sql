-- uses: asked_questions, known_subjects, fitting_clients
WITH named AS (
    SELECT source, question_id, scope, subject FROM asked_questions JOIN known_subjects
      ON len(name_words) > 0
     AND contains(' ' || array_to_string(words, ' ') || ' ', ' ' || array_to_string(name_words, ' ') || ' ')
    UNION
    SELECT source, question_id, 'client', min(subject) FROM fitting_clients
    GROUP BY source, question_id, word HAVING count(DISTINCT subject) = 1
)
SELECT source, question_id,
       coalesce(scope, if(theme = 'overview' AND lowered NOT LIKE '%portfolio%', 'none', 'portfolio')) AS scope,
       subject, theme
FROM asked_questions LEFT JOIN named USING (source, question_id)
