-- The comparison of the subjects of a question without its worded verdict.
-- uses: open_question_subjects, live_portfolio, wallet_model
WITH compared AS (
    FROM open_question_subjects QUALIFY count(*) OVER (PARTITION BY source, question_id) > 1
), benchmarks AS (
    FROM wallet_model
    QUALIFY row_number() OVER (PARTITION BY entity_name ORDER BY total_gap_zar_m DESC NULLS LAST, entity_id, sector) = 1
), clients AS (
    SELECT entity_name, sector,
           [p.share_pct_pillar1, p.share_pct_pillar2, p.share_pct_pillar3, p.blended_share_pct] AS shares,
           [p.gap_zar_m_pillar1, p.gap_zar_m_pillar2, p.gap_zar_m_pillar3, p.total_gap_zar_m] AS gaps,
           [b.share_pct_pillar1, b.share_pct_pillar2, b.share_pct_pillar3, b.blended_share_pct] AS benchmark_shares,
           if(top_down_reliability = 'moderate',
              [b.gap_zar_m_pillar1, b.gap_zar_m_pillar2, b.gap_zar_m_pillar3, b.total_gap_zar_m], NULL) AS literal_gaps
    FROM live_portfolio p LEFT JOIN benchmarks b USING (entity_name)
), covered AS (
    SELECT * FROM compared JOIN clients ON subject = entity_name WHERE scope = 'client'
    UNION ALL
    SELECT * FROM compared JOIN clients ON subject = sector
    ANTI JOIN (SELECT source, question_id, subject AS entity_name FROM compared WHERE scope = 'client')
        USING (source, question_id, entity_name)
    WHERE scope = 'sector'
), means AS (
    SELECT source, question_id, scope, subject, ['1', '2', '3', 'blended'][n] AS pillar,
           count(entity_name) AS client_count, avg(shares[n]) AS predicted_share_pct,
           avg(gaps[n]) AS predicted_gap_zar_m, avg(benchmark_shares[n]) AS top_down_share_pct,
           avg(literal_gaps[n]) AS top_down_gap_zar_m
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS n FROM compared)
    LEFT JOIN covered USING (source, question_id, scope, subject)
    GROUP BY ALL
)
SELECT *,
       if(predicted_gap_zar_m IS NOT NULL AND count(predicted_gap_zar_m) OVER rivals > 1,
          rank() OVER (rivals ORDER BY predicted_gap_zar_m DESC NULLS LAST), NULL)::INT AS predicted_rank,
       if(top_down_gap_zar_m IS NOT NULL AND count(top_down_gap_zar_m) OVER rivals > 1,
          rank() OVER (rivals ORDER BY top_down_gap_zar_m DESC NULLS LAST), NULL)::INT AS top_down_rank
FROM means
WINDOW rivals AS (PARTITION BY source, question_id, pillar)
