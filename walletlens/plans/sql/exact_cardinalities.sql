-- The true counts that the sketches estimate.
-- uses: raw_rows
SELECT ledger, period, count(*) AS row_count, count(DISTINCT record_id) AS ids, count(DISTINCT entity_id) AS entities,
       count(DISTINCT beneficiary_name) AS beneficiaries
FROM (SELECT *, unnest([coalesce(strftime(date, '%Y-%m'), 'undated'), 'all']) AS period FROM raw_rows)
GROUP BY ledger, period
