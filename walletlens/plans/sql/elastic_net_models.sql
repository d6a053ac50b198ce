-- A model for every target and grid point, fitted on all rows (held_out is null) and without each company in turn.
-- Every fold is aggregated from its own rows. Each of the 27 sign patterns is solved by Gaussian elimination, and the
-- one that comes closest to the optimality conditions is kept.
-- uses: share_training_set
WITH folds AS (
    SELECT DISTINCT target, unnest([entity_name, NULL]) AS held_out FROM share_training_set
), fold_rows AS (
    SELECT target, held_out, x1, x2, coalesce(x3, 0) AS x3, label
    FROM folds JOIN share_training_set USING (target) WHERE entity_name IS DISTINCT FROM held_out
), moments AS (
    SELECT target, held_out, count(*) AS n, if(min(label) = max(label), min(label), avg(label)) AS intercept,
           avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3,
           if(min(x1) = max(x1), 1, stddev_pop(x1)) AS s1, if(min(x2) = max(x2), 1, stddev_pop(x2)) AS s2,
           if(min(x3) = max(x3), 1, stddev_pop(x3)) AS s3,
           covar_pop(x1, label) / s1 AS c1, covar_pop(x2, label) / s2 AS c2, covar_pop(x3, label) / s3 AS c3,
           covar_pop(x1, x2) / s1 / s2 AS g12, covar_pop(x1, x3) / s1 / s3 AS g13, covar_pop(x2, x3) / s2 / s3 AS g23
    FROM fold_rows GROUP BY target, held_out
), trials AS (
    SELECT *, [0.00001, 0.0001, 0.001, 0.01, 0.1][trial // 135 + 1]::DOUBLE AS alpha,
           [0.1, 0.25, 0.5, 0.75, 0.9][trial // 27 % 5 + 1]::DOUBLE AS l1_ratio,
           trial // 9 % 3 - 1 AS t1, trial // 3 % 3 - 1 AS t2, trial % 3 - 1 AS t3
    FROM (SELECT *, unnest(range(25 * 27)) AS trial FROM moments)
), systems AS (
    SELECT *, alpha * l1_ratio AS l1, 1 + alpha * (1 - l1_ratio) AS d,
           abs(t1 * t2) * g12 AS a12, abs(t1 * t3) * g13 AS a13, abs(t2 * t3) * g23 AS a23,
           abs(t1) * (c1 - l1 * t1) AS r1, abs(t2) * (c2 - l1 * t2) AS r2, abs(t3) * (c3 - l1 * t3) AS r3
    FROM trials
), reduced AS (
    SELECT *, d - a23 * a23 / d AS b22, a12 - a13 * a23 / d AS b12, d - a13 * a13 / d AS b11,
           r1 - a13 * r3 / d AS q1, r2 - a23 * r3 / d AS q2
    FROM systems
), solved AS (
    SELECT *, (q1 - b12 * q2 / b22) / (b11 - b12 * b12 / b22) AS w1, (q2 - b12 * w1) / b22 AS w2,
           (r3 - a13 * w1 - a23 * w2) / d AS w3
    FROM reduced
)
SELECT target, held_out, alpha, l1_ratio, n, intercept, [m1, m2, m3] AS means, [s1, s2, s3] AS scales,
       arg_min([w1, w2, w3], greatest(
           if(t1 = 0, abs(c1 - g12 * w2 - g13 * w3) - l1, -t1 * w1),
           if(t2 = 0, abs(c2 - g12 * w1 - g23 * w3) - l1, -t2 * w2),
           if(t3 = 0, abs(c3 - g13 * w1 - g23 * w2) - l1, -t3 * w3))) AS weights
FROM solved
GROUP BY ALL
