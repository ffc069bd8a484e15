-- The least row of each trip beside the least row of its route.
SELECT feed_id, trip_id, route_id, service_id, shape_id, direction_id, route_short_name, route_type,
    agency_id, coalesce(route_type IN (3, 700), false) AS is_bus
FROM (
    SELECT * FROM trips WHERE trip_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feed_id, trip_id ORDER BY route_id, service_id, shape_id, direction_id)
) JOIN (
    SELECT * FROM routes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feed_id, route_id ORDER BY route_short_name, route_type, agency_id)
) USING (feed_id, route_id)
