-- How well each pattern fits its line.
-- uses: ordered_cuts stop_points
SELECT feed_id, shape_id, route_id, direction_id, count(DISTINCT stop_id) AS nstops,
    CAST(round(max(offset_m)) AS BIGINT) AS max_offset_m,
    count(DISTINCT stop_id) FILTER (offset_m > 100) AS far_stops,
    count(*) FILTER (onward.stop_sequence < stop_sequence) AS "backward",
    count(*) FILTER (onward.stop_id = stop_id) AS same_stop
FROM (
    SELECT c.*, 2 * 6371008.8 * asin(sqrt(least(1, sin(radians(snap_lat - s.geometry.lat) / 2) ^ 2
        + cos(radians(snap_lat)) * cos(radians(s.geometry.lat))
        * sin(radians(snap_lon - s.geometry.lon) / 2) ^ 2))) AS offset_m
    FROM ordered_cuts c JOIN stop_points s USING (feed_id, stop_id)
)
GROUP BY ALL
