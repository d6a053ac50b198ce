WITH lines AS (
    SELECT note_id, kind, if(kind = 'briefing', '## ', '### Q: ') AS mark,
           unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM analyst_notes)
    WHERE kind IN ('briefing', 'answers')
), numbered AS (
    SELECT *, starts_with(line, mark) AND line != mark AS is_heading,
           count(*) FILTER (is_heading) OVER (PARTITION BY note_id ORDER BY line_no)::INT AS section_no
    FROM lines
), sections AS (
    SELECT note_id, kind, section_no, '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$' AS edges,
           regexp_replace(max(line[len(mark) + 1:]) FILTER (is_heading), edges, '', 'g') AS title,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_heading), '') AS below
    FROM numbered WHERE section_no > 0 GROUP BY note_id, kind, section_no
)
SELECT note_id,
       if(kind = 'briefing', regexp_replace(split_part(regexp_replace(title, '^[0-9]+\.', ''), '—', 1), edges, '', 'g'),
           title)
           AS heading,
       kind, section_no, regexp_replace(below, edges, '', 'g') AS body
FROM sections
QUALIFY section_no = max(section_no) OVER (PARTITION BY note_id, heading)
