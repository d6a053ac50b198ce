-- uses: report_selection, excerpt_bodies
SELECT folder, chosen_file, method, year_detected, flag, replace(folder, ' ', '_') || '_excerpt.txt' AS excerpt_file,
       excerpt_pages,
       format(e'Source: {}\nTotal relevant pages extracted: {}\n{}\n\n{}', chosen_file, excerpt_pages, repeat('=', 80),
              narrowed) AS excerpt
FROM report_selection JOIN excerpt_bodies USING (doc_path)
WHERE target_year IS NULL
