-- How much of each feed the day's buses use.
-- uses: active_trips stop_events stop_points shape_lines
SELECT t.feed_id, count(DISTINCT t.route_id) AS nroutes, count(DISTINCT t.trip_id) AS ntrips,
    count(c.stop_id) AS ncalls, count(DISTINCT s.stop_id) AS nstops, count(DISTINCT l.shape_id) AS nshapes
FROM active_trips t
LEFT JOIN (SELECT feed_id, shape_id FROM shape_lines) l ON l.feed_id = t.feed_id AND l.shape_id = t.shape_id
LEFT JOIN stop_events c ON c.feed_id = t.feed_id AND c.trip_id = t.trip_id
LEFT JOIN stop_points s ON s.feed_id = c.feed_id AND s.stop_id = c.stop_id
WHERE t.is_bus
GROUP BY ALL
