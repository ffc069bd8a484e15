-- Distances between the stops of each route and direction.
-- uses: segment_lengths
SELECT feed_id, route_id, dir AS direction_id, count(*) AS npairs, min(m) AS min_m,
    median(m) AS median_m, avg(m) AS mean_m, max(m) AS max_m
FROM (
    SELECT feed_id, route_id, dir, start_id, end_id, min(distance_m) AS m
    FROM segment_lengths WHERE start_id <> end_id GROUP BY ALL
)
GROUP BY ALL
