-- Each stop's nearest point on its shape, found by trying every edge.
-- uses: running_patterns stop_points measured_vertices
WITH shares AS (
    SELECT v.*, stop_id, s.geometry.lon AS x, s.geometry.lat AS y,
        if(step = 0, 0, least(1, greatest(0,
            ((x - lon) * (next_lon - lon) + (y - lat) * (next_lat - lat))
            / ((next_lon - lon) ^ 2 + (next_lat - lat) ^ 2)))) AS t
    FROM (SELECT DISTINCT feed_id, shape_id, stop_id FROM running_patterns)
    JOIN stop_points s USING (feed_id, stop_id)
    JOIN measured_vertices v USING (feed_id, shape_id)
    WHERE next_lon IS NOT NULL
), feet AS (
    SELECT *, if(t = 1, next_lon, lon + t * (next_lon - lon)) AS snap_lon,
        if(t = 1, next_lat, lat + t * (next_lat - lat)) AS snap_lat,
        sqrt((x - snap_lon) ^ 2 + (y - snap_lat) ^ 2) AS gap
    FROM shares
), nearest AS (
    SELECT * FROM feet QUALIFY gap <= min(gap) OVER (PARTITION BY feed_id, shape_id, stop_id) + 1e-12
)
SELECT feed_id, shape_id, stop_id,
    if(whole = 0, 0, (behind + CAST(t * step AS HUGEINT)) / whole) AS fraction, snap_lon, snap_lat
FROM nearest
QUALIFY row_number() OVER (PARTITION BY feed_id, shape_id, stop_id ORDER BY vertex_no) = 1
