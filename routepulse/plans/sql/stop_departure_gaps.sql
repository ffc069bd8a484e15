-- The gaps between buses per route, direction and stop.
-- uses: bus_departure_gaps
SELECT feed_id, route_id, direction_id, stop_id, count(*) AS ndepartures,
    min(departure_s) AS first_s, max(departure_s) AS last_s, min(gap_s) AS min_gap_s,
    max(gap_s) AS max_gap_s, avg(gap_s) AS mean_gap_s,
    sum(gap_s * gap_s) / (2 * sum(gap_s)) AS mean_wait_s
FROM bus_departure_gaps
GROUP BY ALL
