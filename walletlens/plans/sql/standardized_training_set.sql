-- uses: share_training_set
SELECT *,
       (x1 - avg(x1) OVER w) / if(min(x1) OVER w = max(x1) OVER w, 1, stddev_pop(x1) OVER w) AS z1,
       (x2 - avg(x2) OVER w) / if(min(x2) OVER w = max(x2) OVER w, 1, stddev_pop(x2) OVER w) AS z2,
       (x3 - avg(x3) OVER w) / if(min(x3) OVER w = max(x3) OVER w, 1, stddev_pop(x3) OVER w) AS z3
FROM share_training_set
WINDOW w AS (PARTITION BY target)
