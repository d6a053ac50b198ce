-- uses: yearly_folders, excerpt_bodies
SELECT target_year, folder, canonical, chosen_file, flag,
       format('{}_{}_excerpt.txt', replace(canonical, ' ', '_'), target_year) AS excerpt_file,
       excerpt_pages, excerpt_pages < 15 AS full_dump, if(full_dump, whole, narrowed) AS excerpt_body
FROM yearly_folders JOIN excerpt_bodies USING (doc_path)
WHERE canonical IS NOT NULL
