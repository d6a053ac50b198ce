-- uses: model_terms
SELECT * EXCLUDE (alpha, l1_ratio) FROM model_terms WHERE alpha = 0.001 AND l1_ratio = 0.5
