-- Where and when each bus trip starts and ends.
-- uses: stop_events trip_hops stop_points
WITH stations AS (
    SELECT s.feed_id, s.stop_id, p.stop_id AS station
    FROM stop_points s JOIN stop_points p ON p.feed_id = s.feed_id AND p.stop_id = s.parent_station
), ends AS (
    SELECT feed_id, trip_id, arg_min(start_stop_id, hop_no) AS first_stop,
        arg_max(end_stop_id, hop_no) AS last_stop
    FROM trip_hops GROUP BY ALL
), times AS (
    SELECT feed_id, trip_id, min(departure_s) AS start_s, max(arrival_s) AS end_s
    FROM stop_events WHERE is_bus GROUP BY ALL
)
SELECT e.feed_id, trip_id, coalesce(a.station, first_stop) AS start_station,
    coalesce(b.station, last_stop) AS end_station, start_s, end_s
FROM ends e
JOIN times USING (feed_id, trip_id)
LEFT JOIN stations a ON a.feed_id = e.feed_id AND a.stop_id = first_stop
LEFT JOIN stations b ON b.feed_id = e.feed_id AND b.stop_id = last_stop
WHERE end_s > start_s
