-- uses: raw_rows, fiscal_windows
SELECT entity_name, count(*) AS ledger_rows, min(date) AS min_date, max(date) AS max_date
FROM raw_rows ANTI JOIN fiscal_windows USING (entity_name)
WHERE entity_name IS NOT NULL
GROUP BY entity_name
