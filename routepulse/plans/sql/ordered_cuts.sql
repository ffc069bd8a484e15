-- Each pattern's stops in order along its line, each with the one that follows.
-- uses: running_patterns snap_stops
SELECT *, lead(struct_pack(stop_sequence, stop_id, stop_name, fraction, snap_lon, snap_lat)) OVER (
    PARTITION BY feed_id, service_date, shape_id, route_id, direction_id
    ORDER BY fraction, stop_sequence, stop_id
) AS onward
FROM running_patterns JOIN snap_stops USING (feed_id, shape_id, stop_id)
