-- uses: fiscal_windows, silver_rows
-- Counts the open windows on every single day, and joins runs of days with the same count.
WITH days AS (
    SELECT entity_name, unnest(generate_series(min(window_start), max(window_end), INTERVAL 1 DAY))::DATE AS day
    FROM fiscal_windows GROUP BY entity_name
), counted AS (
    SELECT entity_name, day, count(*) FILTER (day BETWEEN window_start AND window_end)::INTEGER AS open_windows
    FROM days JOIN fiscal_windows USING (entity_name) GROUP BY ALL
), runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY entity_name, open_windows ORDER BY day)::INTEGER AS run
    FROM counted WHERE open_windows != 1
), breaks AS (
    SELECT entity_name, min(day) AS first_day, max(day) AS last_day, open_windows
    FROM runs GROUP BY entity_name, open_windows, run
)
SELECT b.*, count(s.date) AS silver_rows, coalesce(sum(s.amount_zar::DECIMAL(38, 6)), 0)::DOUBLE AS booked_zar,
       if(open_windows = 0, 'gap', 'overlap') AS kind, (open_windows - 1) * booked_zar AS miscounted_zar
FROM breaks b LEFT JOIN silver_rows s ON s.entity_name = b.entity_name AND s.date BETWEEN first_day AND last_day
GROUP BY b.entity_name, first_day, last_day, open_windows
