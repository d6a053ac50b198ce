-- Besides the inputs, this reads an earlier share_model_fit as stored_terms and its labelled rows as stored_labels.
-- uses: share_training_set
WITH scored AS (
    SELECT target, entity_name, fiscal_year, [x1, x2, coalesce(x3, 0), label] AS figures, label, intercept,
           intercept + sum(coefficient * ([x1, x2, x3][feature_no] - feature_mean) / feature_scale) AS prediction
    FROM share_training_set LEFT JOIN stored_terms USING (target)
    GROUP BY target, entity_name, fiscal_year, figures, label, intercept
), compared AS (
    SELECT s.*, CASE
        WHEN NOT EXISTS (FROM stored_labels k WHERE k.target = s.target AND k.entity_name = s.entity_name)
            THEN 'new_company'
        WHEN t.label IS NULL THEN 'new_year'
        WHEN list_bool_or([abs(figures[j] - [x1, x2, x3, t.label][j]) > 1e-9 * abs(figures[j]) FOR j IN range(1, 5)])
            THEN 'restated'
        ELSE 'trained_on' END AS novelty
    FROM scored s LEFT JOIN stored_labels t USING (target, entity_name, fiscal_year)
)
SELECT target, novelty, count(*) AS labelled_rows, count(DISTINCT entity_name) AS companies,
       avg(prediction - label) AS bias, avg((prediction - label) ** 2) AS mse,
       avg((intercept - label) ** 2) AS baseline_mse, 1 - mse / nullif(baseline_mse, 0) AS skill
FROM compared
GROUP BY target, novelty
