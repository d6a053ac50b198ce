-- uses: latest_records, fiscal_windows
WITH lines AS (
    SELECT *, if(regexp_full_match(fiscal_year_end, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') AND fiscal_year_end NOT LIKE '%0000',
                 try_strptime(fiscal_year_end, '%d %B %Y')::DATE, NULL) AS typed_day
    FROM fiscal_fallback
), last_lines AS (
    SELECT * FROM lines QUALIFY line_no = max(line_no) OVER (PARTITION BY entity_name, fiscal_year)
)
SELECT l.line_no, entity_name, fiscal_year, l.fiscal_year_end, coalesce(r.record_no, z.line_no) AS deciding_no,
       w.window_end AS day_in_force,
       CASE WHEN entity_name IS NULL OR fiscal_year IS NULL THEN 'incomplete'
            WHEN r.record_no IS NOT NULL THEN 'overruled'
            WHEN l.line_no = z.line_no THEN if(w.window_end IS NULL, 'unusable', 'used')
            WHEN l.typed_day = z.typed_day OR l.fiscal_year_end IS NOT DISTINCT FROM z.fiscal_year_end THEN 'repeated'
            ELSE 'corrected' END AS outcome,
       (w.window_end - l.typed_day)::INTEGER AS days_moved,
       outcome != 'incomplete' AND l.typed_day IS NOT NULL AND w.window_end IS NULL AS loses_window
FROM lines l
LEFT JOIN last_lines z USING (entity_name, fiscal_year)
LEFT JOIN latest_records r USING (entity_name, fiscal_year)
LEFT JOIN fiscal_windows w USING (entity_name, fiscal_year)
