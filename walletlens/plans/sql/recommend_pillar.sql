-- uses: score_portfolio
SELECT entity_name, pillar, sum(predicted_gap_zar_m) AS predicted_gap_zar_m,
       sum(internal_zar) / 1e6 / nullif(sum(predicted_total_wallet_zar_m), 0) * 100 AS predicted_share_pct
FROM score_portfolio p WHERE p.predicted_gap_zar_m IS NOT NULL
GROUP BY entity_name, pillar
QUALIFY row_number() OVER (PARTITION BY entity_name ORDER BY sum(p.predicted_gap_zar_m) DESC, pillar) = 1
