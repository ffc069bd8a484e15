-- Every two trips of different feeds that start at about the same time are compared call by call.
-- uses: active_trips numbered_calls stop_points
-- tables: partners
WITH placed AS (
    SELECT feed_id, trip_id, call_no, departure_s, count(*) OVER (PARTITION BY feed_id, trip_id) AS ncalls,
        if("geometry".lon = 0 AND "geometry".lat = 0, NULL, radians("geometry".lon)) AS lon,
        radians("geometry".lat) AS lat
    FROM numbered_calls LEFT JOIN stop_points USING (feed_id, stop_id)
), started AS (
    SELECT *, first(departure_s) OVER (PARTITION BY feed_id, trip_id ORDER BY call_no) AS start_s
    FROM placed
), twins AS (
    SELECT a.feed_id, a.trip_id, {'feed_id': b.feed_id, 'trip_id': b.trip_id} AS twin
    FROM started a JOIN started b USING (ncalls, call_no)
    WHERE a.feed_id <> b.feed_id AND abs(a.start_s - b.start_s) <= 180
        AND coalesce(abs(a.departure_s - b.departure_s) <= 180, true)
        AND sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
            <= sin(50 / 6371008.8) ** 2
    GROUP BY a.feed_id, a.trip_id, twin, ncalls
    HAVING count(*) = ncalls
), counted AS (
    SELECT feed_id, trip_id, count(twin) AS ntwins, min(twin) FILTER (twin.feed_id < feed_id) AS original
    FROM active_trips LEFT JOIN twins USING (feed_id, trip_id)
    GROUP BY feed_id, trip_id
)
SELECT feed_id, trip_id, ntwins, original IS NULL AS kept, original.feed_id AS copy_of_feed_id,
    original.trip_id AS copy_of_trip_id
FROM counted
