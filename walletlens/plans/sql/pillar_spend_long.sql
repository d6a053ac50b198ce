-- uses: clean_rows
SELECT entity_id, entity_name, sector, pillar,
       ['transactional_banking', 'trade_working_capital', 'foreign_cross_border'][pillar] AS pillar_key,
       coalesce(sum(amount_zar::DECIMAL(38, 6))::DOUBLE, 0) AS internal_spend_zar, count(*) AS transaction_count
FROM clean_rows
WHERE date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AND entity_name IS NOT NULL AND sector IS NOT NULL
GROUP BY ALL
