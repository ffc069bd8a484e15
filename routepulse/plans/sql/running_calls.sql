-- The distinct calls on each chosen date.
-- uses: clock_seconds running_trips
SELECT DISTINCT service_date, feed_id, trip_id, stop_sequence, stop_id, arrival_s, departure_s,
    departure_wrapped_s, route_id, route_short_name, direction_id, shape_id, is_bus
FROM clock_seconds JOIN running_trips USING (feed_id, trip_id)
WHERE stop_id IS NOT NULL
