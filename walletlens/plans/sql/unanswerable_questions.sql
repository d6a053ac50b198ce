-- uses: asked_questions, fitting_clients, open_question_subjects
WITH telling AS (
    SELECT *, word IN ('consumer', 'industrials', 'pharma', 'insurance', 'mining', 'estate', 'tech', 'telecoms')
               AS is_industry
    FROM (SELECT DISTINCT source, question_id, unnest(words) AS word FROM asked_questions)
    WHERE is_industry OR NOT (word IN (FROM everyday_words) OR regexp_full_match(word,
        'zero|one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|(thir|four|fif|six|seven|eigh|nine)teen'
        || '|(twen|thir|for|fif|six|seven|eigh|nine)ty|hundred|thousand|(m|b|tr)illion'))
), resolved AS (
    SELECT source, question_id, unnest(regexp_extract_all(lower(subject), '\pL+')) AS word FROM open_question_subjects
    UNION
    SELECT source, question_id, word FROM fitting_clients JOIN open_question_subjects USING (source, question_id, subject)
    WHERE scope = 'client'
), doubts AS (
    SELECT DISTINCT source, question_id, word, if(is_industry, NULL, subject) AS candidate,
           CASE WHEN is_industry THEN 'unknown_sector' WHEN subject IS NULL THEN 'unknown_word'
                ELSE 'ambiguous_client' END AS reason
    FROM (FROM telling ANTI JOIN resolved USING (source, question_id, word))
    LEFT JOIN fitting_clients USING (source, question_id, word)
)
SELECT source, question_id, word, candidate, coalesce(reason, 'no_subject') AS reason, declined
FROM (SELECT source, question_id, count(subject) = 0 AS declined, bool_or(scope = 'none') AS about_nothing
      FROM open_question_subjects GROUP BY ALL)
LEFT JOIN doubts USING (source, question_id)
WHERE about_nothing OR word IS NOT NULL
