-- uses: latest_records
WITH stated AS (
    SELECT entity_name, fiscal_year, fiscal_year_end, 'figures' AS origin FROM latest_records
    UNION ALL
    SELECT entity_name, fiscal_year, fiscal_year_end, 'fallback'
    FROM fiscal_fallback ANTI JOIN latest_records USING (entity_name, fiscal_year)
    WHERE entity_name IS NOT NULL AND fiscal_year IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY entity_name, fiscal_year)
), parsed AS (
    SELECT *, try_strptime(fiscal_year_end, '%d %B %Y')::DATE AS window_end FROM stated
    WHERE regexp_full_match(fiscal_year_end, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
)
SELECT entity_name, fiscal_year, (window_end - INTERVAL 1 YEAR)::DATE + 1 AS window_start, window_end, origin
FROM parsed
WHERE year(window_end) > 0
