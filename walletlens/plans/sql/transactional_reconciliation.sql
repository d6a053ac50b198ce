-- uses: client_flow_summary, current_financials
WITH published AS (
    SELECT entity_name, folder, currency, fiscal_year, revenue_zar_millions FROM current_financials
)
SELECT *, CASE WHEN folder IS NULL THEN 'internal_only' WHEN entity_id IS NULL THEN 'external_only' ELSE 'matched' END
    AS join_status
FROM client_flow_summary FULL JOIN published USING (entity_name)
