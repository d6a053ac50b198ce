-- uses: yearly_folders
SELECT target_year, folder, chosen_file, y.canonical, source_file AS recorded_file,
       CASE WHEN y.canonical IS NULL THEN 'unmapped' WHEN record_no IS NULL THEN 'unread'
            WHEN source_file = chosen_file THEN 'up_to_date' ELSE 'other_source' END AS status
FROM yearly_folders y LEFT JOIN figure_records f ON f.canonical = y.canonical AND fiscal_year = target_year
QUALIFY row_number() OVER (PARTITION BY target_year, folder ORDER BY record_no DESC) = 1
