-- uses: anomaly_findings
SELECT coalesce(rule, 'all') AS rule, count(*) AS anomaly_count, count(DISTINCT entity_name) AS client_count,
       count(DISTINCT rule) AS rule_count
FROM anomaly_findings
GROUP BY ROLLUP (rule)
