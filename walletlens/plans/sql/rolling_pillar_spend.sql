-- uses: clean_rows
WITH snapshots AS (
    SELECT (DATE '2023-07-01' + to_months(n::INT))::DATE AS first_day,
           last_day(DATE '2024-06-01' + to_months(n::INT)) AS as_of
    FROM range(25) steps(n)
)
SELECT as_of, entity_id, entity_name, sector, pillar,
       coalesce(fsum(amount_zar), 0) AS internal_spend_zar, count(*) AS transaction_count
FROM clean_rows JOIN snapshots ON date BETWEEN first_day AND as_of
WHERE entity_name IS NOT NULL AND sector IS NOT NULL
GROUP BY ALL
