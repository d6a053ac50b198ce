-- The held-out prediction of every training row at every grid point.
-- uses: share_training_set, elastic_net_models
SELECT t.target, entity_name, fiscal_year, alpha, l1_ratio, label,
       intercept + list_sum([weights[j] * ([x1, x2, x3][j] - means[j]) / scales[j] FOR j IN [1, 2, 3]]) AS prediction
FROM share_training_set t JOIN elastic_net_models m ON m.target = t.target AND held_out = entity_name
