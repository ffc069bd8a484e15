-- Bus service per stop and window.
-- uses: windowed_bus_calls stop_points
SELECT feed_id, cutoff_set, window_idx, stop_id, "window", BusNum, ntrips,
    minutes // ntrips AS headway, ntrips / (minutes / 60) AS frequency, stop_name, "geometry"
FROM (
    SELECT feed_id, cutoff_set, window_idx, stop_id, "window", (end_s - start_s) // 60 AS minutes,
        count(DISTINCT trip_id) AS ntrips
    FROM windowed_bus_calls GROUP BY ALL
) JOIN (
    SELECT feed_id, cutoff_set, stop_id,
        string_agg(DISTINCT route_short_name, ', ' ORDER BY route_short_name) AS BusNum
    FROM windowed_bus_calls GROUP BY ALL
) USING (feed_id, cutoff_set, stop_id)
JOIN stop_points USING (feed_id, stop_id)
