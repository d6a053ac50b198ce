-- uses: whitespace_matrix, client_benchmarks
WITH top_down AS (
    SELECT entity_name, top_down_reliability, unnest([1, 2, 3]) AS pillar,
           unnest([share_pct_pillar1, share_pct_pillar2, share_pct_pillar3]) AS top_down_share_pct,
           unnest([gap_zar_m_pillar1, gap_zar_m_pillar2, gap_zar_m_pillar3]) AS top_down_gap_zar_m
    FROM client_benchmarks
)
SELECT entity_name, pillar, share_pct AS predicted_share_pct, gap_zar_m AS predicted_gap_zar_m, top_down_share_pct,
       top_down_gap_zar_m, top_down_reliability,
       if(share_pct IS NULL, if(top_down_share_pct IS NULL, 'neither', 'top_down_only'),
                             if(top_down_share_pct IS NULL, 'predicted_only', 'both')) AS coverage
FROM whitespace_matrix FULL JOIN top_down USING (entity_name, pillar)
