-- uses: predicted_opportunities
SELECT row_number() OVER (ORDER BY total_gap_zar_m DESC, entity_name) AS opportunity_rank, entity_name, total_gap_zar_m,
       predicted_share_pct
FROM predicted_opportunities
QUALIFY opportunity_rank <= 5
