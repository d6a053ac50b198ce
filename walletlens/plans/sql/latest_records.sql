SELECT f.*, coalesce(r.entity_name, f.canonical) AS entity_name
FROM figure_records f LEFT JOIN company_registry r USING (canonical)
QUALIFY record_no = max(record_no) OVER (PARTITION BY coalesce(r.entity_name, f.canonical), fiscal_year)
