-- uses: raw_rows
SELECT DISTINCT * REPLACE (upper(currency) AS currency) FROM raw_rows
