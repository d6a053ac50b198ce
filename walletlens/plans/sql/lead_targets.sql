-- The facts behind each client's narrative.
-- uses: raw_rows, score_portfolio
WITH ordered AS (
    SELECT *, predicted_gap_zar_m AS gap, list_position(['trade_receivables', 'trade_payables', 'transactional_revenue',
                                                         'transactional_cost', 'fx_foreign_revenue'], target) AS place,
           gap IS NOT NULL AND row_number() OVER (PARTITION BY entity_name ORDER BY gap DESC NULLS LAST, place) = 1
               AS leads
    FROM score_portfolio
)
SELECT entity_name,
       CASE WHEN count(target) = 0 THEN 'no_data' WHEN count(gap) = 0 THEN 'not_computable' ELSE 'described' END
           AS outcome,
       max(target) FILTER (leads) AS lead_target, max(predicted_total_wallet_zar_m) FILTER (leads) AS lead_wallet_zar_m,
       max(predicted_share_pct) FILTER (leads) AS lead_share_pct, max(gap) FILTER (leads) AS lead_gap_zar_m,
       string_agg(target, ', ' ORDER BY place) FILTER (gap IS NOT NULL AND NOT leads) AS other_targets,
       string_agg(target, ', ' ORDER BY place) FILTER (gap IS NULL) AS skipped_targets
FROM (SELECT DISTINCT entity_name FROM raw_rows WHERE entity_name IS NOT NULL) LEFT JOIN ordered USING (entity_name)
GROUP BY entity_name
