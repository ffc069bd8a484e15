-- The lines between consecutive stops of each pattern.
-- uses: ordered_cuts shape_vertices
WITH cut AS (
    SELECT c.*, list({'lon': v.lon, 'lat': v.lat} ORDER BY vertex_no) FILTER (v.lon IS NOT NULL) AS inside
    FROM ordered_cuts c
    LEFT JOIN shape_vertices v ON v.feed_id = c.feed_id AND v.shape_id = c.shape_id
        AND v.fraction >= c.fraction AND v.fraction < c.onward.fraction
    WHERE onward IS NOT NULL
    GROUP BY ALL
), rounded AS (
    SELECT *, [
        {'lon': round(p.lon, 7), 'lat': round(p.lat, 7)}
        FOR p IN list_concat([{'lon': snap_lon, 'lat': snap_lat}], inside,
            [{'lon': onward.snap_lon, 'lat': onward.snap_lat}])
    ] AS points
    FROM cut
), thinned AS (
    SELECT *, [p FOR p, i IN points IF i = 1 OR p <> points[i - 1]] AS kept FROM rounded
)
SELECT feed_id, service_date, shape_id, route_id, route_short_name AS Bus_Num, direction_id AS dir,
    stop_sequence AS seq, stop_name || ' - ' || onward.stop_name AS seg_nm, stop_name AS start_nm,
    onward.stop_name AS end_nm, stop_id || ' - ' || onward.stop_id AS seg_id, stop_id AS start_id,
    onward.stop_id AS end_id, if(len(kept) = 1, list_concat(kept, kept), kept) AS "geometry"
FROM thinned
