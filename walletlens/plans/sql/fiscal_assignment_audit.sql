-- uses: silver_rows, fiscal_windows
WITH placed AS (
    SELECT *, (SELECT count(*) FROM fiscal_windows w
               WHERE w.entity_name = s.entity_name AND s.date BETWEEN window_start AND window_end) AS hits
    FROM silver_rows s
)
SELECT ledger, entity_name, coalesce(entity_name IN (SELECT entity_name FROM fiscal_windows), false) AS has_calendar,
       count(*) AS silver_rows, count(*) FILTER (hits = 0) AS unassigned_rows,
       count(*) FILTER (hits > 1) AS overlapping_rows, sum(hits)::BIGINT AS assignments,
       coalesce(fsum(amount_zar) FILTER (hits = 0), 0) AS unassigned_zar
FROM placed
GROUP BY ledger, entity_name
