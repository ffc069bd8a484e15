-- Trip starts per route, direction and window.
-- uses: stop_events time_windows
SELECT feed_id, route_id, direction_id, cutoff_set, window_idx, "window", route_short_name,
    count(*) AS ntrips, any_value(end_s - start_s) // 60 // count(*) AS headway,
    count(*) / (any_value(end_s - start_s) / 3600) AS frequency
FROM (
    SELECT * FROM stop_events
    QUALIFY row_number() OVER (PARTITION BY feed_id, trip_id ORDER BY departure_s) = 1
), time_windows
WHERE if(wraps, departure_wrapped_s, departure_s) BETWEEN start_s AND end_s - 1
GROUP BY ALL
