-- Whole-day bus service per stop, with untimed calls at their estimated times.
-- uses: running_calls fill_blank_times stop_points
SELECT feed_id, service_date, stop_id, '0:00-24:00' AS "window",
    string_agg(DISTINCT route_short_name, ', ' ORDER BY route_short_name) AS BusNum,
    count(DISTINCT trip_id) AS ntrips, 1440 // count(DISTINCT trip_id) AS headway,
    count(DISTINCT trip_id) / 24 AS frequency, stop_name, "geometry"
FROM running_calls
LEFT JOIN fill_blank_times USING (feed_id, trip_id, stop_sequence, stop_id)
JOIN stop_points USING (feed_id, stop_id)
WHERE is_bus AND route_short_name IS NOT NULL AND coalesce(departure_s, estimated_s) < 172800
GROUP BY ALL
