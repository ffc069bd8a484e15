-- The vertices of lines, with lengths in whole units of 1e-20 degrees so that sums are exact.
-- uses: numbered_vertices
SELECT *, sum(step) OVER (shape ORDER BY vertex_no) - step AS behind, sum(step) OVER shape AS whole
FROM (
    SELECT *, coalesce(CAST(sqrt((next_lon - lon) ^ 2 + (next_lat - lat) ^ 2) * 1e20 AS HUGEINT), 0) AS step
    FROM numbered_vertices
)
WINDOW shape AS (PARTITION BY feed_id, shape_id)
QUALIFY count(*) OVER shape >= 2
