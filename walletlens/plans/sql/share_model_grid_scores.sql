-- uses: grid_predictions
SELECT target, alpha, l1_ratio, count(*) AS scored_rows, avg((label - prediction) ** 2) AS mse,
       CASE WHEN min(label) < max(label) THEN 1 - mse / var_pop(label) WHEN mse = 0 THEN 1 ELSE 0 END AS r2
FROM grid_predictions
GROUP BY target, alpha, l1_ratio
