-- uses: note_sections
WITH found AS (
    SELECT *, 'percent' AS claim_type, regexp_extract_all(body, '-?[0-9]+(\.[0-9]+)?[\s\x0b\x85\pZ]*%') AS quotes
    FROM note_sections
    UNION ALL
    SELECT *, 'rand_zar_m', regexp_extract_all(lower(body),
        'r[\s\x0b\x85\pZ]?-?[0-9]+([.,][0-9]+)?[\s\x0b\x85\pZ]*(trillion|bn|billion|million|m)($|[^\pL\pN\pM_])')
    FROM note_sections
)
SELECT note_id, heading, claim_type, claim_no::INT AS claim_no, kind,
       replace(regexp_extract(quoted, '-?[0-9]+([.,][0-9]+)?'), ',', '')::DOUBLE
           * CASE WHEN quoted LIKE '%trillion%' THEN 1e6 WHEN quoted LIKE '%b%' THEN 1e3 ELSE 1 END AS stated_value
FROM (SELECT *, unnest(quotes) AS quoted, generate_subscripts(quotes, 1) AS claim_no FROM found)
