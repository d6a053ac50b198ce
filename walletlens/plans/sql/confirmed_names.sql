SELECT DISTINCT coalesce(r.entity_name, e.folder) AS entity_name
FROM current_extracts e LEFT JOIN company_registry r ON r.canonical = e.folder
