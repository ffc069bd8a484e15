-- The stop lists of each route and direction.
-- uses: numbered_calls
SELECT feed_id, route_id, direction_id,
    CAST(row_number() OVER (
        PARTITION BY feed_id, route_id, direction_id ORDER BY count(*) DESC, min(trip_id)
    ) AS INT) AS variant_no,
    stop_ids, count(*) AS ntrips, min(trip_id) AS first_trip_id
FROM (
    SELECT feed_id, route_id, direction_id, trip_id, list(stop_id ORDER BY call_no) AS stop_ids
    FROM numbered_calls GROUP BY ALL
)
GROUP BY feed_id, route_id, direction_id, stop_ids
