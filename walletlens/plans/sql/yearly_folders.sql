-- uses: report_selection
SELECT *, (SELECT min(canonical) FROM company_registry WHERE list_contains(folder_aliases, lower(folder))) AS canonical
FROM report_selection
WHERE target_year IS NOT NULL
