-- Every ledger or confirmed name with its form after case folding and white space reduction.
-- uses: raw_rows, confirmed_names
SELECT entity_name,
       trim(regexp_replace(replace(replace(lower(entity_name), 'ß', 'ss'), 'ς', 'σ'), '[\s\x0b\x85\pZ]+', ' ', 'g'))
           AS loose
FROM (SELECT entity_name FROM raw_rows UNION SELECT entity_name FROM confirmed_names)
WHERE entity_name IS NOT NULL
