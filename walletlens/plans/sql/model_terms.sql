-- The models fitted on all rows, with one row per feature.
-- uses: elastic_net_models
SELECT target, alpha, l1_ratio, feature_no, n AS training_rows, means[feature_no] AS feature_mean,
       scales[feature_no] AS feature_scale, weights[feature_no] AS coefficient, intercept
FROM (SELECT *, unnest([1, 2, 3]) AS feature_no FROM elastic_net_models WHERE held_out IS NULL)
WHERE feature_no < 3 OR target = 'fx_foreign_revenue'
