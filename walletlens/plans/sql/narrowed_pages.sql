-- uses: marked_pages
SELECT doc_path, page_no,
       CASE WHEN relevant_pages < 15 THEN 'full_dump' WHEN topics IS NULL THEN 'context' ELSE 'matched' END
           AS page_role,
       topics, relevant_pages
FROM (SELECT *, count(*) FILTER (is_relevant) OVER (PARTITION BY doc_path) AS relevant_pages FROM marked_pages)
WHERE is_relevant OR relevant_pages < 15
