-- Service within 400 metres of each stop.
-- uses: placed_calls
WITH served AS (SELECT DISTINCT feed_id, stop_id, lon, lat FROM placed_calls),
near AS MATERIALIZED (
    SELECT a.feed_id, a.stop_id, b.feed_id AS near_feed, b.stop_id AS near_stop
    FROM served a JOIN served b ON b.lat BETWEEN a.lat - 0.004 AND a.lat + 0.004
    WHERE sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        <= sin(400 / 6371008.8 / 2) ^ 2
)
SELECT n.feed_id, n.stop_id, count(DISTINCT (near_feed, near_stop)) AS nstops,
    count(DISTINCT near_feed) AS nfeeds, count(DISTINCT (near_feed, trip_id)) AS ntrips,
    count(DISTINCT (near_feed, trip_id)) / 24 AS frequency
FROM near n JOIN placed_calls c ON c.feed_id = near_feed AND c.stop_id = near_stop
GROUP BY ALL
