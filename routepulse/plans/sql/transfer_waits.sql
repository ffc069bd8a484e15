-- Each arrival against every departure within 400 metres.
-- uses: trip_hops stop_points
WITH placed AS (
    SELECT feed_id, stop_id, "geometry".lon AS lon, "geometry".lat AS lat
    FROM stop_points WHERE lon <> 0 OR lat <> 0
), near AS MATERIALIZED (
    SELECT a.feed_id, a.stop_id, b.feed_id AS near_feed, b.stop_id AS near_stop,
        2 * 6371008.8 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS metres
    FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - 0.004 AND a.lat + 0.004
    WHERE metres <= 400
), offered AS MATERIALIZED (
    SELECT DISTINCT n.feed_id, n.stop_id, near_feed, route_id, departure_s, metres
    FROM near n JOIN trip_hops h ON h.feed_id = near_feed AND h.start_stop_id = near_stop
), waits AS (
    SELECT h.feed_id, p.stop_id, h.route_id, h.direction_id, h.trip_id, h.hop_no,
        min(o.departure_s - h.arrival_s) FILTER (
            o.departure_s >= h.arrival_s + metres
            AND (near_feed <> h.feed_id OR o.route_id <> h.route_id)) AS wait_s
    FROM trip_hops h
    JOIN placed p ON p.feed_id = h.feed_id AND p.stop_id = h.end_stop_id
    LEFT JOIN offered o ON o.feed_id = p.feed_id AND o.stop_id = p.stop_id
    WHERE h.arrival_s IS NOT NULL
    GROUP BY ALL
)
SELECT feed_id, stop_id, route_id, direction_id, count(*) AS narrivals, count(wait_s) AS nconnected,
    min(wait_s) AS min_wait_s, avg(wait_s) AS mean_wait_s, max(wait_s) AS max_wait_s
FROM waits
GROUP BY ALL
