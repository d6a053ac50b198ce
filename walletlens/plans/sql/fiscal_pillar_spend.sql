-- uses: clean_rows, fiscal_windows
WITH cells AS (
    SELECT entity_name, fiscal_year, unnest([1, 2, 3]) AS pillar,
           greatest(window_start, DATE '2023-07-01') AS first_day, least(window_end, DATE '2026-06-30') AS last_day,
           window_start < DATE '2023-07-01' OR window_end > DATE '2026-06-30' AS partial_window
    FROM fiscal_windows WHERE origin = 'figures'
)
SELECT c.entity_name, fiscal_year, c.pillar, coalesce(sum(amount_zar::DECIMAL(38, 6))::DOUBLE, 0) AS internal_spend_zar,
       count(record_id) AS transaction_count, first_day AS window_start, last_day AS window_end,
       (last_day - first_day + 1)::INT AS window_days, partial_window
FROM cells c
LEFT JOIN clean_rows r ON r.entity_name = c.entity_name AND r.pillar = c.pillar AND date BETWEEN first_day AND last_day
GROUP BY ALL
