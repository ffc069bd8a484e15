-- Null keys, repeats and conflicts per feed and table. Keys and rows are compared as JSON text.
WITH keyed AS (
    SELECT feed_id, 'agency' AS table_name, [agency_id] AS k, to_json(t) AS r FROM agency t
    UNION ALL SELECT feed_id, 'stops', [stop_id], to_json(t) FROM stops t
    UNION ALL SELECT feed_id, 'routes', [route_id], to_json(t) FROM routes t
    UNION ALL SELECT feed_id, 'trips', [trip_id], to_json(t) FROM trips t
    UNION ALL SELECT feed_id, 'stop_times', [trip_id, stop_sequence::TEXT], to_json(t) FROM stop_times t
    UNION ALL SELECT feed_id, 'shapes', [shape_id, shape_pt_sequence::TEXT], to_json(t) FROM shapes t
    UNION ALL SELECT feed_id, 'calendar', [service_id], to_json(t) FROM calendar t
    UNION ALL SELECT feed_id, 'calendar_dates', [service_id, "date"], to_json(t) FROM calendar_dates t
)
SELECT feed_id, table_name, count(*) AS nrows, count(*) FILTER (list_count(k) < len(k)) AS null_keys,
    count(*) - count(DISTINCT r) AS repeats,
    count(DISTINCT k) FILTER (list_count(k) = len(k) AND variants > 1) AS conflicts
FROM keyed
JOIN (SELECT feed_id, table_name, k, count(DISTINCT r) AS variants FROM keyed GROUP BY ALL)
    USING (feed_id, table_name, k)
GROUP BY ALL
