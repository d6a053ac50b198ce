-- uses: link_question_clients
SELECT question_id, entity_name, CASE
           WHEN entity_name IS NULL AND regexp_matches(t, '^help$|help me|what can (you|i)|what (should|could) i ask'
               || '|how do(es)? (this|you) work|what (questions|things) can (you|i)|capabilit') THEN 'help'
           WHEN (contains(t, 'top') AND regexp_matches(t, 'opportunit|gap|priorit'))
               OR regexp_matches(t, '(biggest|largest) gap') THEN 'top'
           WHEN entity_name IS NULL THEN 'unmatched'
           WHEN regexp_matches(t, '(^|[^\pL\pN\pM_])ml($|[^\pL\pN\pM_])|machine learning|elastic ?net|model predict'
               || '|predict.*(wallet|share|gap)') THEN 'prediction'
           WHEN regexp_matches(t, 'reliab|trust|confiden|literal|benchmark') THEN 'reliability'
           WHEN regexp_matches(t, 'why.*(so large|so big|so high|large gap|huge)') THEN 'explain'
           WHEN regexp_matches(t, 'anomal|issue|flag|weird|wrong') THEN 'anomalies'
           WHEN regexp_matches(t, 'lead with|pitch|recommend|prioriti[sz]e|which pillar') THEN 'recommend'
           ELSE 'summary' END AS intent,
       if(intent = 'top', least(coalesce(TRY_CAST(regexp_extract(t, 'top[\s\x0b\x85\pZ]*([0-9]+)', 1) AS DOUBLE), 5),
                                2147483647)::INT, NULL) AS top_n
FROM link_question_clients
JOIN (SELECT question_id, regexp_replace(lower(coalesce(text, '')), '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g') AS t
      FROM banker_questions) USING (question_id)
