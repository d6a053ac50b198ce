-- Every distinct page with its topics, whether it is relevant, and its text as an excerpt shows it.
-- uses: page_topics
SELECT doc_path, page_no, topics,
       regexp_replace(coalesce(text, ''), '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g') AS stripped,
       EXISTS (FROM page_topics t WHERE t.doc_path = p.doc_path AND abs(t.page_no::BIGINT - p.page_no) <= 1)
           AS is_relevant
FROM (SELECT DISTINCT * FROM report_pages) p LEFT JOIN page_topics USING (doc_path, page_no)
