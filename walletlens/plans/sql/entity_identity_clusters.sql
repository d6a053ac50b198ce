-- uses: raw_rows, loose_names
WITH RECURSIVE pairs AS (
    SELECT DISTINCT entity_id, entity_name, loose FROM raw_rows JOIN loose_names USING (entity_name)
), links AS (
    SELECT DISTINCT a.entity_id AS from_id, b.entity_id AS to_id FROM pairs a JOIN pairs b USING (loose)
), reach AS (
    SELECT from_id, to_id FROM links
    UNION
    SELECT reach.from_id, links.to_id FROM reach JOIN links ON reach.to_id = links.from_id
), clusters AS (
    SELECT from_id AS entity_id, min(to_id) AS cluster_id FROM reach GROUP BY from_id
)
SELECT entity_id, entity_name, cluster_id,
       count(DISTINCT entity_id) OVER (PARTITION BY cluster_id) AS cluster_ids,
       count(DISTINCT entity_name) OVER (PARTITION BY cluster_id) AS cluster_names,
       cluster_ids = 1 AND cluster_names = 1 AS one_to_one
FROM pairs JOIN clusters USING (entity_id)
