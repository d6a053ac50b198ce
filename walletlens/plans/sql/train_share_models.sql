-- uses: best_settings, model_terms, share_training_set
SELECT target, feature_no, alpha, l1_ratio, r2, mse, training_rows, companies, feature_mean, feature_scale, coefficient,
       intercept, target = 'fx_foreign_revenue' AS log_space
FROM best_settings
JOIN model_terms USING (target, alpha, l1_ratio)
JOIN (SELECT target, count(DISTINCT entity_name) AS companies FROM share_training_set GROUP BY target) USING (target)
