-- The least row of each stop.
SELECT feed_id, stop_id, stop_name, parent_station,
    if(abs(stop_lon) <= 180 AND abs(stop_lat) <= 90, {'lon': stop_lon, 'lat': stop_lat}, NULL) AS "geometry"
FROM stops
WHERE stop_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed_id, stop_id ORDER BY stop_name, stop_lon, stop_lat, parent_station)
