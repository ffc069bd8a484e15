-- Each distinct bus departure with the seconds to the next.
-- uses: stop_events
SELECT *, lead(departure_s) OVER (
    PARTITION BY feed_id, route_id, direction_id, stop_id ORDER BY departure_s) - departure_s AS gap_s
FROM (
    SELECT DISTINCT feed_id, route_id, direction_id, stop_id, departure_s
    FROM stop_events WHERE is_bus AND departure_s IS NOT NULL
)
