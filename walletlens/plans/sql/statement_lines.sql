WITH ungrouped AS (
    SELECT DISTINCT doc_path, page_no, string_split(regexp_replace(regexp_replace(lower(text),
               '([0-9])[,\xa0]([0-9])', '\1\2', 'g'), '([0-9])[,\xa0]([0-9])', '\1\2', 'g'), chr(10)) AS raw_lines
    FROM filing_pages
), tidied AS (
    SELECT *, [trim(regexp_replace(line, '[\s\x0b\x85\pZ]+', ' ', 'g')) FOR line IN raw_lines] AS lines FROM ungrouped
), numbered AS (
    SELECT doc_path, page_no, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_extract(array_to_string(lines, chr(10)), 'amounts in (r|[a-z]{3})( million| thousand|[''’]000)',
                          ['code', 'size']) AS unit
    FROM tidied WHERE contains(array_to_string(lines, chr(10)), 'consolidated')
), marked AS (
    SELECT *, regexp_extract_all(line, '[0-9]+') AS numbers,
           regexp_full_match(line, '(notes? )?20[0-9]{2}( 20[0-9]{2})*') AND list_unique(numbers) = len(numbers)
               AS is_heading
    FROM numbered WHERE unit.code != ''
), headed AS (
    SELECT *, string_split(line, ' ') AS parts, last_value(if(is_heading, numbers, NULL) IGNORE NULLS)
               OVER (PARTITION BY doc_path, page_no ORDER BY line_no) AS years
    FROM marked
), items AS (
    SELECT *, parts[-len(years):] AS cells,
           regexp_replace(array_to_string(parts[:-len(years) - 1], ' '), ' [0-9]+(\.[0-9]+)?$', '') AS caption
    FROM headed WHERE NOT is_heading AND len(parts) > len(years)
), cells AS (
    SELECT *, unnest(years)::INT AS fiscal_year, unnest(cells) AS cell FROM items
    WHERE NOT regexp_matches(caption, '[0-9]')
      AND list_bool_and([regexp_full_match(c, '-?[0-9]+(\.[0-9]+)?|\([0-9]+(\.[0-9]+)?\)|-|–|n/a') FOR c IN cells])
)
SELECT doc_path, page_no, line_no, fiscal_year, caption, if(unit.code = 'r', 'ZAR', upper(unit.code)) AS currency,
       if(cell IN ('-', '–'), 0, try_cast(translate(cell, '()', '-') AS DOUBLE))
           / if(unit.size = ' million', 1, 1000) AS value_m
FROM cells
