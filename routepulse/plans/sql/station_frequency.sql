-- Service per station.
-- uses: counted_calls stop_points
SELECT c.feed_id, station.stop_id AS station_id, station.stop_name AS station_name,
    count(DISTINCT c.stop_id) AS nstops, count(DISTINCT trip_id) AS ntrips,
    count(DISTINCT trip_id) / 24 AS frequency,
    string_agg(DISTINCT route_short_name, ', ' ORDER BY route_short_name) AS lines, station.geometry
FROM counted_calls c
JOIN stop_points s ON s.feed_id = c.feed_id AND s.stop_id = c.stop_id
LEFT JOIN stop_points p ON p.feed_id = c.feed_id AND p.stop_id = s.parent_station
JOIN stop_points station
    ON station.feed_id = c.feed_id AND station.stop_id = coalesce(p.stop_id, s.stop_id)
GROUP BY ALL
