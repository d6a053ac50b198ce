-- uses: live_portfolio, score_portfolio, pillar_spend_wide
SELECT count(*) AS client_count, avg(blended_share_pct) AS avg_share_pct,
       coalesce(sum(total_gap_zar_m), 0) AS total_gap_zar_m,
       count(*) FILTER (benchmarked) AS benchmarked_clients, count(*) FILTER (NOT benchmarked) AS model_only_clients,
       (SELECT count(*) FROM score_portfolio) AS prediction_rows
FROM (SELECT *, entity_name IN (SELECT entity_name FROM pillar_spend_wide) AS benchmarked FROM live_portfolio)
