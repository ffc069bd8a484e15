-- Ids that their target table lacks.
WITH used AS (
    SELECT feed_id, 'routes.agency_id' AS link, 'agency' AS target, agency_id AS id FROM routes
    UNION ALL SELECT feed_id, 'trips.route_id', 'route', route_id FROM trips
    UNION ALL SELECT feed_id, 'trips.service_id', 'service', service_id FROM trips
    UNION ALL SELECT feed_id, 'trips.shape_id', 'shape', shape_id FROM trips
    UNION ALL SELECT feed_id, 'stop_times.trip_id', 'trip', trip_id FROM stop_times
    UNION ALL SELECT feed_id, 'stop_times.stop_id', 'stop', stop_id FROM stop_times
    UNION ALL SELECT feed_id, 'stops.parent_station', 'stop', parent_station FROM stops
), defined AS (
    SELECT feed_id, 'agency' AS target, agency_id AS id FROM agency
    UNION SELECT feed_id, 'route', route_id FROM routes
    UNION SELECT feed_id, 'service', service_id FROM calendar
    UNION SELECT feed_id, 'service', service_id FROM calendar_dates
    UNION SELECT feed_id, 'shape', shape_id FROM shapes
    UNION SELECT feed_id, 'trip', trip_id FROM trips
    UNION SELECT feed_id, 'stop', stop_id FROM stops
)
SELECT feed_id, link, id AS missing_id, count(*) AS nrows
FROM used ANTI JOIN defined USING (feed_id, target, id)
WHERE id IS NOT NULL
GROUP BY ALL
