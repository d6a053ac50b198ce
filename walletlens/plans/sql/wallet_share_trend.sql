-- uses: wallet_model_multiyear
WITH shares AS (
    SELECT entity_name, fiscal_year, unnest([1, 2, 3]) AS pillar,
           unnest([share_pct_pillar1, share_pct_pillar2, share_pct_pillar3]) AS share_pct
    FROM wallet_model_multiyear WHERE NOT partial_window
)
SELECT later.*, earlier.share_pct AS previous_share_pct, round(later.share_pct - earlier.share_pct, 2) AS change_points,
       CASE sign(change_points) WHEN 1 THEN 'gained' WHEN -1 THEN 'lost' ELSE 'flat' END AS trend
FROM shares later JOIN shares earlier USING (entity_name, pillar)
WHERE earlier.fiscal_year = later.fiscal_year - 1 AND change_points IS NOT NULL
