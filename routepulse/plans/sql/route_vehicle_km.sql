-- Bus kilometres per route.
-- uses: active_trips segment_lengths
SELECT t.feed_id, t.route_id, route_short_name, agency_id, count(DISTINCT trip_id) AS ntrips,
    count(DISTINCT trip_id) FILTER (distance_m IS NOT NULL) AS measured_trips,
    coalesce(sum(distance_m), 0) / 1000 AS vehicle_km
FROM active_trips t
LEFT JOIN segment_lengths s ON s.feed_id = t.feed_id AND s.shape_id = t.shape_id
    AND s.route_id = t.route_id AND dir IS NOT DISTINCT FROM direction_id
WHERE is_bus
GROUP BY ALL
