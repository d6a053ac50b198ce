WITH documents AS (
    SELECT doc_path, string_split(doc_path, '/') AS parts, count(DISTINCT page_no) AS page_count
    FROM report_pages GROUP BY doc_path
), files AS (
    SELECT *, parts[3] AS file_name,
           lower(regexp_replace(regexp_replace(regexp_replace(file_name, '[-_]+', ' ', 'g'),
               '([A-Za-z])([0-9])', '\1 \2', 'g'), '([0-9])([A-Za-z])', '\1 \2', 'g')) AS spaced
    FROM documents
    WHERE len(parts) = 3 AND regexp_full_match(parts[1], 'reports(-[0-9]{4})?')
      AND parts[2] NOT IN ('', '_extracted') AND ends_with(parts[3], '.pdf')
)
SELECT doc_path, TRY_CAST(parts[1][9:] AS INT) AS target_year, parts[2] AS folder, file_name, page_count,
       regexp_matches(spaced, '(^|[^\pL\pN])af[sr]($|[^\pL\pN])|annual financial statement') AS is_statement,
       regexp_matches(spaced, 'annual report|integrated report|(^|[^\pL\pN])iar($|[^\pL\pN])') AS is_report,
       regexp_matches(spaced || chr(10) || lower(file_name), 'circular|1h[a-z]*[0-9]|interim|half.?year')
           AS is_excluded,
       regexp_matches(file_name, '\([0-9]+\)') AS is_copy,
       list_max(regexp_extract_all(file_name, '20[12][0-9]'))::INT AS year_detected
FROM files
