-- The windows of each valid cutoff set.
WITH bounds AS (
    SELECT cutoff_set, i, if(isfinite(h) AND h >= 0, try_cast(floor(h * 60 + 0.5) AS BIGINT), NULL) AS m
    FROM (SELECT cutoff_set, generate_subscripts(cutoffs, 1) AS i, unnest(cutoffs) AS h FROM cutoff_sets)
), labelled AS (
    SELECT *, printf('%d:%02d', if(m > 1440, m - 1440, m) // 60, m % 60) AS clock FROM bounds
)
SELECT a.cutoff_set, CAST(a.i - 1 AS INT) AS window_idx, a.clock || '-' || b.clock AS "window",
    a.m * 60 AS start_s, b.m * 60 AS end_s, max(b.m) OVER (PARTITION BY a.cutoff_set) <= 1440 AS wraps
FROM labelled a JOIN labelled b ON a.cutoff_set = b.cutoff_set AND a.i + 1 = b.i
QUALIFY bool_and(coalesce(a.m < b.m, false)) OVER (PARTITION BY a.cutoff_set)
