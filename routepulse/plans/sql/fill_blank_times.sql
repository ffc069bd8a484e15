-- Departures interpolated for untimed calls.
-- uses: numbered_calls
SELECT feed_id, trip_id, call_no, stop_sequence, stop_id,
    if(tb >= ta, ta + (tb - ta) * (call_no - a) // (b - a), NULL) AS estimated_s
FROM (
    SELECT c.feed_id, c.trip_id, c.call_no, c.stop_sequence, c.stop_id,
        max(t.call_no) FILTER (t.call_no < c.call_no) AS a,
        min(t.call_no) FILTER (t.call_no > c.call_no) AS b,
        arg_max(t.departure_s, t.call_no) FILTER (t.call_no < c.call_no) AS ta,
        arg_min(t.departure_s, t.call_no) FILTER (t.call_no > c.call_no) AS tb
    FROM numbered_calls c
    LEFT JOIN (FROM numbered_calls WHERE departure_s IS NOT NULL) t USING (feed_id, trip_id)
    WHERE c.departure_s IS NULL
    GROUP BY ALL
)
