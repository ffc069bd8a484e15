-- Each call with the next one of its trip.
-- uses: numbered_calls
SELECT a.feed_id, a.trip_id, a.call_no AS hop_no, a.stop_id AS start_stop_id,
    b.stop_id AS end_stop_id, a.departure_s, b.arrival_s, b.arrival_s - a.departure_s AS run_s,
    a.route_id, a.direction_id, a.shape_id, a.is_bus
FROM numbered_calls a
JOIN numbered_calls b ON a.feed_id = b.feed_id AND a.trip_id = b.trip_id AND a.call_no + 1 = b.call_no
