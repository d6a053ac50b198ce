-- Each word of a question with every client that has it or, failing any, a word one letter off.
-- uses: asked_questions, known_subjects
SELECT source, question_id, word, subject, word = owned AS exact
FROM (SELECT source, question_id, unnest(words) AS word FROM asked_questions)
JOIN (SELECT subject, unnest(name_words) AS owned FROM known_subjects WHERE scope = 'client')
  ON abs(len(word) - len(owned)) <= 1 AND levenshtein(word, owned) <= 4
WHERE word NOT IN (FROM everyday_words) AND owned NOT IN (FROM everyday_words)
  AND list_bool_or([left(word, n) = left(owned, n)
                    AND (word[n + 2:] IN (owned[n + 1:], owned[n + 2:]) OR word[n + 1:] = owned[n + 2:])
                    FOR n IN range(len(word) + 1)])
QUALIFY exact = bool_or(exact) OVER (PARTITION BY word)
