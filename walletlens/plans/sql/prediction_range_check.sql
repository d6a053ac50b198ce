-- uses: scored_activity, share_training_set
WITH ranges AS (
    SELECT target, [min(x1), min(x2), min(x3)] AS lows, [max(x1), max(x2), max(x3)] AS highs
    FROM share_training_set GROUP BY target
), scored AS (
    SELECT * FROM scored_activity WHERE alpha = 0.001 AND l1_ratio = 0.5
    QUALIFY prospect_id IS NOT NULL OR fiscal_year = max(fiscal_year) OVER (PARTITION BY entity_name, target)
), features AS (
    SELECT *, greatest(lows[j] - x[j], x[j] - highs[j]) / scales[j] AS excess
    FROM (SELECT *, unnest(range(1, len(x) + 1)) AS j FROM scored JOIN ranges USING (target))
)
SELECT if(prospect_id IS NULL, 'client', 'prospect') AS source, coalesce(prospect_id::VARCHAR, entity_name) AS subject,
       target, predicted_share_pct, predicted_gap_zar_m, max(excess) >= 1e-6 AS extrapolated,
       string_agg('x' || j || if(x[j] > highs[j], ' high', ' low'), ', ' ORDER BY j) FILTER (excess >= 1e-6)
           AS outside_features,
       if(max(excess) >= 1e-6, max(excess), 0) AS largest_excess
FROM features GROUP BY ALL
