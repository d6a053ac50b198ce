-- uses: silver_to_gold, client_benchmarks
SELECT entity_name, entity_id IS NOT NULL AS has_benchmark, top_down_reliability, currency, fiscal_year,
       data_vintage_flag
FROM (SELECT DISTINCT entity_name FROM silver_to_gold) LEFT JOIN client_benchmarks USING (entity_name)
