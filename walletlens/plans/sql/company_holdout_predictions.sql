-- uses: grid_predictions
SELECT * EXCLUDE (alpha, l1_ratio) FROM grid_predictions WHERE alpha = 0.001 AND l1_ratio = 0.5
