-- Bus service per segment, by the hops that drive it.
-- uses: trip_hops route_segments all_lines_paths
WITH paths AS (
    SELECT * FROM route_segments
    QUALIFY row_number() OVER (PARTITION BY feed_id, route_id, dir, start_id, end_id ORDER BY shape_id) = 1
), by_route AS (
    SELECT h.feed_id, h.route_id, CAST(dir AS VARCHAR) AS direction_id, start_stop_id, end_stop_id,
        count(*) AS ntrips, count(*) / 24 AS frequency, p.geometry
    FROM trip_hops h
    JOIN paths p ON p.feed_id = h.feed_id AND p.route_id = h.route_id
        AND dir IS NOT DISTINCT FROM h.direction_id AND start_id = start_stop_id AND end_id = end_stop_id
    WHERE is_bus AND Bus_Num IS NOT NULL AND departure_s < 172800
    GROUP BY ALL
)
SELECT * FROM by_route
UNION ALL
SELECT feed_id, p.route_id, p.direction_id, start_stop_id, end_stop_id, CAST(sum(ntrips) AS BIGINT),
    sum(ntrips) / 24, p.geometry
FROM by_route JOIN all_lines_paths p USING (feed_id, start_stop_id, end_stop_id)
GROUP BY ALL
