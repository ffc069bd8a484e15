-- Trips per stop and hour.
-- uses: counted_calls stop_points
SELECT *, CAST(list_position(trips_by_hour, list_max(trips_by_hour)) - 1 AS INT) AS peak_hour,
    list_max(trips_by_hour) AS peak_trips,
    CAST(len([n FOR n IN trips_by_hour IF n > 0]) AS INT) AS hours_served
FROM (
    SELECT feed_id, stop_id, [len([x FOR x IN visits IF x = h]) FOR h IN range(24)] AS trips_by_hour
    FROM (
        SELECT feed_id, stop_id, list(h) AS visits
        FROM (SELECT DISTINCT feed_id, stop_id, trip_id, departure_wrapped_s // 3600 AS h FROM counted_calls)
        SEMI JOIN stop_points USING (feed_id, stop_id)
        GROUP BY ALL
    )
)
