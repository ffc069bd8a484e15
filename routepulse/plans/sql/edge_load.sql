-- Bus trips per directed edge.
-- uses: shape_edges active_trips
SELECT feed_id, start_lat, start_lng, end_lat, end_lng, count(DISTINCT shape_id) AS nshapes,
    count(DISTINCT route_id) AS nroutes, count(DISTINCT trip_id) AS ntrips,
    count(DISTINCT trip_id) / 24 AS frequency
FROM shape_edges JOIN active_trips USING (feed_id, shape_id)
WHERE is_bus AND (start_lat <> end_lat OR start_lng <> end_lng)
GROUP BY ALL
