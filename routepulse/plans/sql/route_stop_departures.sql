-- Bus departures per route, direction and stop.
-- uses: counted_calls
SELECT feed_id, route_id, route_short_name, direction_id, stop_id, count(*) AS ntrips,
    count(*) / 24 AS frequency
FROM counted_calls
WHERE is_bus
GROUP BY ALL
