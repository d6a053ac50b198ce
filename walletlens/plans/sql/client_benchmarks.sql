-- uses: wallet_model, opportunity_ranking
SELECT m.*
FROM wallet_model m JOIN opportunity_ranking USING (entity_id, entity_name, sector)
QUALIFY opportunity_rank = min(opportunity_rank) OVER (PARTITION BY entity_name)
