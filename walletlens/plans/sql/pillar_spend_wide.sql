-- uses: pillar_spend_long
SELECT entity_id, entity_name, sector,
       sum(if(pillar = 1, internal_spend_zar, 0)) AS pillar1_zar,
       sum(if(pillar = 2, internal_spend_zar, 0)) AS pillar2_zar,
       sum(if(pillar = 3, internal_spend_zar, 0)) AS pillar3_zar,
       (3 - count(*))::INT AS missing_pillars,
       pillar1_zar + pillar2_zar + pillar3_zar AS total_internal_spend_zar,
       round_even(pillar1_zar / nullif(total_internal_spend_zar, 0) * 10000, 0) / 10000 AS pillar1_fraction,
       round_even(pillar2_zar / nullif(total_internal_spend_zar, 0) * 10000, 0) / 10000 AS pillar2_fraction,
       round_even(pillar3_zar / nullif(total_internal_spend_zar, 0) * 10000, 0) / 10000 AS pillar3_fraction
FROM pillar_spend_long
GROUP BY entity_id, entity_name, sector
