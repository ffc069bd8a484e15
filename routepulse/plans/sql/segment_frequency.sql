-- Whole-day bus service per segment, by the departures from its start stop.
-- uses: route_paths all_lines_paths counted_calls
WITH by_route AS (
    SELECT p.*, count(*) AS ntrips
    FROM route_paths p
    JOIN counted_calls c ON c.feed_id = p.feed_id AND c.service_date = p.service_date
        AND c.route_id = p.route_id AND c.stop_id = p.start_stop_id
        AND CAST(c.direction_id AS VARCHAR) IS NOT DISTINCT FROM p.direction_id
    GROUP BY ALL
)
SELECT feed_id, service_date, route_id, route_short_name, direction_id, segment_name, start_stop_name,
    end_stop_name, '0:00-24:00' AS "window", ntrips / 24 AS frequency, ntrips, start_stop_id,
    end_stop_id, segment_id, "geometry"
FROM (
    SELECT * FROM by_route
    UNION ALL
    SELECT p.*, CAST(sum(ntrips) AS BIGINT)
    FROM all_lines_paths p JOIN by_route USING (feed_id, service_date, start_stop_id, end_stop_id)
    GROUP BY ALL
)
