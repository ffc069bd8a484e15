-- Whole-day service of all modes per stop.
-- uses: counted_calls stop_points
SELECT feed_id, service_date, stop_id, '0:00-24:00' AS "window",
    string_agg(DISTINCT route_short_name, ', ' ORDER BY route_short_name) AS service_Names,
    count(DISTINCT trip_id) AS ntrips, 1440 // count(DISTINCT trip_id) AS Headway,
    count(DISTINCT trip_id) / 24 AS frequency, stop_name, "geometry"
FROM counted_calls JOIN stop_points USING (feed_id, stop_id)
GROUP BY ALL
