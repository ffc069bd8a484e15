-- The calls of named bus routes in each window that holds them.
-- uses: stop_events time_windows
SELECT *
FROM stop_events, time_windows
WHERE is_bus AND route_short_name IS NOT NULL
    AND if(wraps, departure_wrapped_s, departure_s) BETWEEN start_s AND end_s - 1
