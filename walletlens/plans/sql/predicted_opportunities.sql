-- uses: score_portfolio
SELECT entity_name, count(*)::INT AS computable_targets, sum(internal_zar / 1e6) AS internal_zar_m,
       sum(predicted_total_wallet_zar_m) AS predicted_total_wallet_zar_m, sum(predicted_gap_zar_m) AS total_gap_zar_m,
       internal_zar_m / nullif(sum(predicted_total_wallet_zar_m), 0) * 100 AS predicted_share_pct
FROM score_portfolio WHERE predicted_gap_zar_m IS NOT NULL
GROUP BY entity_name
