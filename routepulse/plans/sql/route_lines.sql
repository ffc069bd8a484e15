-- Each route and direction on its most used path.
-- uses: running_trips shape_lines
SELECT feed_id, route_id, direction_id, service_date, route_short_name, route_type, shape_id,
    ntrips, 1440 // ntrips AS headway, ntrips / 24 AS frequency, "geometry"
FROM (
    SELECT DISTINCT * EXCLUDE (trip_id, service_id),
        count(*) OVER (PARTITION BY feed_id, route_id, direction_id) AS ntrips,
        count(*) OVER (PARTITION BY feed_id, route_id, direction_id, shape_id) AS runs
    FROM running_trips
) JOIN shape_lines USING (feed_id, shape_id)
QUALIFY row_number() OVER (PARTITION BY feed_id, route_id, direction_id ORDER BY runs DESC, shape_id) = 1
