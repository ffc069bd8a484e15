-- Bus speed per stop pair and hour.
-- uses: trip_hops segment_lengths
SELECT h.feed_id, start_stop_id, end_stop_id, CAST(departure_s // 3600 % 24 AS INT) AS "hour",
    count(*) AS nhops, avg(run_s) AS mean_run_s, 3.6 * sum(m) / nullif(sum(run_s), 0) AS speed_kmh
FROM trip_hops h
JOIN (
    SELECT feed_id, shape_id, route_id, dir, start_id, end_id, min(distance_m) AS m
    FROM segment_lengths GROUP BY ALL
) s ON s.feed_id = h.feed_id AND s.shape_id = h.shape_id AND s.route_id = h.route_id
    AND dir IS NOT DISTINCT FROM direction_id AND start_id = start_stop_id AND end_id = end_stop_id
WHERE is_bus AND start_stop_id <> end_stop_id AND departure_s < 172800 AND run_s >= 0
GROUP BY ALL
