-- Each trip's calls in order.
-- uses: stop_events
SELECT *, CAST(row_number() OVER (
    PARTITION BY feed_id, trip_id ORDER BY stop_sequence, stop_id, arrival_s, departure_s
) AS INT) AS call_no
FROM stop_events
WHERE stop_sequence IS NOT NULL
