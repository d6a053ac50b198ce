-- uses: silver_to_gold, anomaly_findings
SELECT entity_name, count(rule) AS anomaly_count,
       string_agg(rule || ':' || pillar, '; ' ORDER BY list_position([
           'proxy_breakdown', 'wallet_unavailable', 'reliability_insufficient', 'scale_mismatch_low_reliability',
           'statistical_outlier_high', 'statistical_outlier_low'], rule), pillar) AS anomalies
FROM (SELECT DISTINCT entity_name FROM silver_to_gold) LEFT JOIN anomaly_findings USING (entity_name)
GROUP BY entity_name
