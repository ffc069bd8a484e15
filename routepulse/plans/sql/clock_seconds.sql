-- Arrivals and departures in seconds, plain and wrapped.
-- uses: timed_rows
SELECT feed_id, trip_id, stop_sequence, stop_id, arrival_s, departure_s,
    arrival_s - if(arrival_s >= 86400, 86400, 0) AS arrival_wrapped_s,
    departure_s - if(departure_s >= 86400, 86400, 0) AS departure_wrapped_s,
    malformed
FROM timed_rows
