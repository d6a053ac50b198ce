-- uses: score_portfolio
WITH valid AS (
    SELECT entity_name, pillar, internal_zar / 1e6 AS flow, predicted_total_wallet_zar_m AS wallet,
           predicted_gap_zar_m AS gap
    FROM score_portfolio WHERE predicted_total_wallet_zar_m > 0
)
SELECT entity_name, sum(flow) AS internal_zar_m, sum(wallet) AS predicted_total_wallet_zar_m,
       sum(gap) AS total_gap_zar_m,
       sum(flow) / sum(wallet) * 100 AS blended_share_pct,
       sum(flow) FILTER (pillar = 1) / sum(wallet) FILTER (pillar = 1) * 100 AS share_pct_pillar1,
       sum(gap) FILTER (pillar = 1) AS gap_zar_m_pillar1,
       sum(flow) FILTER (pillar = 2) / sum(wallet) FILTER (pillar = 2) * 100 AS share_pct_pillar2,
       sum(gap) FILTER (pillar = 2) AS gap_zar_m_pillar2,
       sum(flow) FILTER (pillar = 3) / sum(wallet) FILTER (pillar = 3) * 100 AS share_pct_pillar3,
       sum(gap) FILTER (pillar = 3) AS gap_zar_m_pillar3
FROM (SELECT DISTINCT entity_name FROM score_portfolio) LEFT JOIN valid USING (entity_name)
GROUP BY entity_name
