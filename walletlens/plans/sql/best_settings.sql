-- uses: share_model_grid_scores
SELECT * FROM share_model_grid_scores
QUALIFY row_number() OVER (PARTITION BY target ORDER BY round(r2, 12) DESC, alpha, l1_ratio) = 1
