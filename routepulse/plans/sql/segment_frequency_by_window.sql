-- Bus service per segment and window.
-- uses: route_paths all_lines_paths windowed_bus_calls
WITH by_route AS (
    SELECT p.*, cutoff_set, window_idx, "window", end_s - start_s AS window_s, count(*) AS ntrips
    FROM route_paths p
    JOIN windowed_bus_calls c ON c.feed_id = p.feed_id AND c.route_id = p.route_id
        AND c.stop_id = p.start_stop_id
        AND CAST(c.direction_id AS VARCHAR) IS NOT DISTINCT FROM p.direction_id
    GROUP BY ALL
)
SELECT feed_id, cutoff_set, window_idx, route_id, route_short_name, direction_id, segment_name,
    start_stop_name, end_stop_name, "window", ntrips / (window_s / 3600) AS frequency, ntrips,
    start_stop_id, end_stop_id, segment_id, "geometry"
FROM (
    SELECT * FROM by_route
    UNION ALL
    SELECT p.*, cutoff_set, window_idx, "window", window_s, CAST(sum(ntrips) AS BIGINT)
    FROM all_lines_paths p JOIN by_route USING (feed_id, start_stop_id, end_stop_id)
    GROUP BY ALL
)
