-- uses: clean_transactions
WITH counts AS (
    SELECT count(*) AS rows_raw, (SELECT count(*) FROM clean_transactions) AS rows_clean,
           coalesce(string_agg(DISTINCT currency, '|' ORDER BY currency), '') AS variants_before,
           coalesce(string_agg(DISTINCT upper(currency), '|' ORDER BY upper(currency)), '') AS variants_after,
           count(*) FILTER (upper(currency) IS DISTINCT FROM 'ZAR') AS non_zar_rows
    FROM transactional_ledger
)
SELECT rows_raw, rows_clean, rows_raw - rows_clean AS duplicates_dropped,
       round_even(duplicates_dropped / nullif(rows_raw, 0) * 100 * 10000, 0) / 10000 AS duplicate_pct,
       variants_before, variants_after, non_zar_rows
FROM counts
