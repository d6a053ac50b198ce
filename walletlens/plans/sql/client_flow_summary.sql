-- uses: clean_transactions
SELECT entity_id, entity_name, sector, count(*) AS transaction_count,
       coalesce(fsum(amount_zar), 0) AS total_amount_zar,
       coalesce(fsum(amount_zar) FILTER (direction = 'inbound'), 0) AS inbound_amount_zar,
       coalesce(fsum(amount_zar) FILTER (direction = 'outbound'), 0) AS outbound_amount_zar,
       inbound_amount_zar - outbound_amount_zar AS net_amount_zar, min(date) AS min_date, max(date) AS max_date
FROM clean_transactions WHERE entity_name IS NOT NULL AND sector IS NOT NULL
GROUP BY entity_id, entity_name, sector
