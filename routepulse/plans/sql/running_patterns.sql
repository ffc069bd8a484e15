-- The drawable stops of each bus pattern on each chosen date.
-- uses: running_calls stop_points shape_vertices
SELECT service_date, feed_id, shape_id, route_id, direction_id, stop_sequence, stop_id,
    route_short_name, stop_name, count(DISTINCT trip_id) AS ntrips
FROM running_calls
JOIN stop_points USING (feed_id, stop_id)
SEMI JOIN shape_vertices USING (feed_id, shape_id)
WHERE is_bus AND stop_sequence IS NOT NULL AND "geometry" IS NOT NULL
GROUP BY ALL
