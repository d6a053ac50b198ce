-- uses: scored_activity, best_settings
SELECT * EXCLUDE (prospect_id, x, scales)
FROM scored_activity SEMI JOIN best_settings USING (target, alpha, l1_ratio) WHERE prospect_id IS NULL
QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY entity_name, target)
