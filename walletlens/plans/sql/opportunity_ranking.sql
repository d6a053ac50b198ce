-- uses: wallet_model
SELECT row_number() OVER (ORDER BY total_gap_zar_m DESC NULLS LAST, entity_name, entity_id, sector) AS opportunity_rank,
       entity_id, entity_name, sector, data_vintage_flag, top_down_reliability,
       total_internal_zar_m, total_wallet_zar_m, blended_share_pct, total_gap_zar_m
FROM wallet_model
