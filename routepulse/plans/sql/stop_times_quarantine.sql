-- The distinct bad rows of stop_times.
-- uses: timed_rows
SELECT *, count(*) AS ncopies
FROM (
    SELECT r.feed_id, r.trip_id, stop_sequence, r.stop_id, arrival_time, departure_time,
        CASE WHEN r.trip_id IS NULL OR r.stop_id IS NULL OR stop_sequence IS NULL THEN 'missing_key'
            WHEN malformed THEN 'bad_time'
            WHEN t.trip_id IS NULL THEN 'unknown_trip'
            WHEN s.stop_id IS NULL THEN 'unknown_stop'
            WHEN departure_s < arrival_s THEN 'leaves_early' END AS reason
    FROM timed_rows r
    LEFT JOIN (SELECT DISTINCT feed_id, trip_id FROM trips) t USING (feed_id, trip_id)
    LEFT JOIN (SELECT DISTINCT feed_id, stop_id FROM stops) s USING (feed_id, stop_id)
)
WHERE reason IS NOT NULL
GROUP BY ALL
