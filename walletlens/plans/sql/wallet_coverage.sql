-- uses: wallet_model, wallet_model_multiyear
WITH both_models AS (
    SELECT 'current' AS model, * FROM wallet_model
    UNION ALL BY NAME
    SELECT 'multiyear' AS model, * FROM wallet_model_multiyear
)
SELECT model, count(entity_name) AS row_count,
       count(total_wallet_pillar1_zar_m) AS pillar1_wallets, count(total_wallet_pillar2_zar_m) AS pillar2_wallets,
       count(total_wallet_pillar3_zar_m) AS pillar3_wallets, count(share_pct_pillar1) AS pillar1_shares,
       count(share_pct_pillar2) AS pillar2_shares, count(share_pct_pillar3) AS pillar3_shares,
       count(*) FILTER (top_down_reliability = 'moderate') AS moderate_rows,
       count(*) FILTER (top_down_reliability = 'low') AS low_rows,
       count(*) FILTER (top_down_reliability = 'insufficient') AS insufficient_rows
FROM (VALUES ('current'), ('multiyear')) models(model) LEFT JOIN both_models USING (model)
GROUP BY model
