-- The counted calls at stops with a real position.
-- uses: counted_calls stop_points
SELECT feed_id, stop_id, trip_id, s.geometry.lon AS lon, s.geometry.lat AS lat
FROM counted_calls JOIN stop_points s USING (feed_id, stop_id)
WHERE s.geometry.lon <> 0 OR s.geometry.lat <> 0
