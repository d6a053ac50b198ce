-- Every document's narrowed and whole text in the layout of an excerpt.
-- uses: marked_pages
SELECT doc_path, count(*) FILTER (is_relevant) AS excerpt_pages,
       coalesce(string_agg(format(e'--- PAGE {} (matched: {}) ---\n{}\n\n', page_no, coalesce(topics, 'context'),
           stripped),
                           '' ORDER BY page_no) FILTER (is_relevant), '') AS narrowed,
       string_agg(format(e'--- PAGE {} (full dump) ---\n{}\n\n', page_no, stripped), '' ORDER BY page_no) AS whole
FROM marked_pages
GROUP BY doc_path
