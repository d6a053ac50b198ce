-- uses: fiscal_pillar_spend
SELECT entity_name, fiscal_year, window_start, window_end, window_days, partial_window,
       sum(internal_spend_zar) FILTER (pillar = 1) AS pillar1_zar,
       sum(internal_spend_zar) FILTER (pillar = 2) AS pillar2_zar,
       sum(internal_spend_zar) FILTER (pillar = 3) AS pillar3_zar,
       sum(internal_spend_zar) AS total_internal_spend_zar
FROM fiscal_pillar_spend
GROUP BY ALL
