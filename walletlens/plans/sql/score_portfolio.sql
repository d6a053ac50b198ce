-- uses: scored_activity
SELECT * EXCLUDE (prospect_id, alpha, l1_ratio, x, scales)
FROM scored_activity WHERE prospect_id IS NULL AND alpha = 0.001 AND l1_ratio = 0.5
QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY entity_name, target)
