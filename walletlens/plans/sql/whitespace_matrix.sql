-- uses: live_portfolio
WITH cells AS (
    SELECT entity_name, unnest([1, 2, 3]) AS pillar,
           unnest([share_pct_pillar1, share_pct_pillar2, share_pct_pillar3]) AS share_pct,
           unnest([gap_zar_m_pillar1, gap_zar_m_pillar2, gap_zar_m_pillar3]) AS gap_zar_m
    FROM live_portfolio
)
SELECT *, CASE WHEN share_pct >= 100 THEN 'full' WHEN share_pct < 100 THEN 'open' ELSE 'not_estimated' END
           AS cell_state,
       if(share_pct > 25, 75, 100 - share_pct) AS heat_value, if(share_pct > 100, 0, 100 - share_pct) AS unclaimed_pct
FROM cells
