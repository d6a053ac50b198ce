-- uses: report_catalog
WITH allowed AS (
    FROM report_catalog QUALIFY NOT is_excluded OR bool_and(is_excluded) OVER (PARTITION BY target_year, folder)
), considered AS (
    FROM allowed WINDOW same_folder AS (PARTITION BY target_year, folder)
    QUALIFY CASE WHEN bool_or(is_statement) OVER same_folder THEN is_statement
                 WHEN bool_or(is_report) OVER same_folder THEN is_report ELSE true END
)
SELECT doc_path, target_year, folder, file_name AS chosen_file,
       if(is_statement, 'afs_match', 'fallback_no_afs_label') AS method, year_detected,
       nullif(concat_ws('; ', if(is_excluded, 'exclusion_relaxed', NULL), if(is_statement, NULL, 'no_afs_label'),
                        nullif(known_flag, '')), '') AS flag
FROM considered LEFT JOIN company_registry ON canonical = lower(folder)
QUALIFY row_number() OVER (PARTITION BY target_year, folder ORDER BY year_detected DESC NULLS LAST, is_copy,
    file_name) = 1
