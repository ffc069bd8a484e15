-- Bus trips beside all trips at every stop.
-- uses: stop_points bus_stop_frequency all_stop_frequency
SELECT feed_id, stop_id, coalesce(b.ntrips, 0) AS bus_trips, coalesce(a.ntrips, 0) AS all_trips,
    coalesce(b.ntrips, 0) / a.ntrips AS bus_share,
    CASE WHEN a.ntrips IS NULL THEN 'none' WHEN b.ntrips IS NULL THEN 'no_bus'
        WHEN a.ntrips = b.ntrips THEN 'bus_only' ELSE 'mixed' END AS coverage
FROM stop_points
LEFT JOIN bus_stop_frequency b USING (feed_id, stop_id)
LEFT JOIN all_stop_frequency a USING (feed_id, stop_id)
