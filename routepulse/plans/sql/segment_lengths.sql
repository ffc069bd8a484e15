-- Segments with their length on the grid.
-- uses: route_segments segments_to_utm
WITH steps AS (
    SELECT *, sqrt((easting - lag(easting) OVER w) ^ 2 + (northing - lag(northing) OVER w) ^ 2) AS m
    FROM segments_to_utm
    WINDOW w AS (PARTITION BY feed_id, shape_id, route_id, dir, seq, start_id ORDER BY point_no)
)
SELECT g.*, epsg, sum(m) AS distance_m
FROM route_segments g
JOIN steps s ON s.feed_id = g.feed_id AND s.shape_id = g.shape_id AND s.route_id = g.route_id
    AND s.dir IS NOT DISTINCT FROM g.dir AND s.seq = g.seq AND s.start_id = g.start_id
GROUP BY ALL
