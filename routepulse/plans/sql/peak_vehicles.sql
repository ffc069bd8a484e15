-- The most buses under way, counted at the start of every trip.
-- uses: stop_events
WITH spans AS (
    SELECT feed_id, unnest([route_id, NULL]) AS route_id, start_s, end_s
    FROM (
        SELECT feed_id, route_id, trip_id, min(departure_s) AS start_s, max(arrival_s) AS end_s
        FROM stop_events WHERE is_bus GROUP BY ALL
    )
    WHERE end_s > start_s
)
SELECT s.feed_id, s.route_id, count(*) AS ntrips, CAST(sum(s.end_s - s.start_s) AS BIGINT) AS service_s,
    count(*) FILTER (s.start_s <= t.start_s AND t.start_s < s.end_s) AS peak, t.start_s AS peak_s
FROM spans s
JOIN (SELECT DISTINCT feed_id, route_id, start_s FROM spans) t
    ON s.feed_id = t.feed_id AND s.route_id IS NOT DISTINCT FROM t.route_id
GROUP BY s.feed_id, s.route_id, t.start_s
QUALIFY row_number() OVER (PARTITION BY s.feed_id, s.route_id ORDER BY peak DESC, peak_s) = 1
