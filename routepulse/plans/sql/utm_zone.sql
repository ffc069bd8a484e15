-- Each feed's UTM zone.
-- uses: route_segments snap_stops
SELECT *, CAST(CASE
        WHEN ref_lat >= 56 AND ref_lat < 64 AND ref_lon >= 3 AND ref_lon < 12 THEN 32
        WHEN ref_lat BETWEEN 72 AND 84 AND ref_lon >= 0 AND ref_lon < 42
            THEN 31 + 2 * floor((ref_lon + 3) / 12)
        WHEN ref_lon = 180 THEN 1
        ELSE floor((ref_lon + 180) / 6) + 1
    END AS INT) AS "zone",
    if(ref_lat < 0, 32700, 32600) + "zone" AS epsg
FROM (
    SELECT g.feed_id, g.geometry[1].lon AS ref_lon, g.geometry[1].lat AS ref_lat
    FROM route_segments g
    JOIN snap_stops s ON s.feed_id = g.feed_id AND s.shape_id = g.shape_id AND stop_id = start_id
    QUALIFY row_number() OVER (PARTITION BY g.feed_id ORDER BY g.shape_id, fraction) = 1
)
