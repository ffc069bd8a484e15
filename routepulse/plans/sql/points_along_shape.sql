-- Snapped stops and vertices in one order.
-- uses: snap_stops shape_vertices
SELECT feed_id, shape_id,
    CAST(row_number() OVER (
        PARTITION BY feed_id, shape_id ORDER BY round(fraction, 9), NOT cut_flag, stop_id, vertex_no
    ) - 1 AS INT) AS point_no,
    cut_flag, stop_id, vertex_no, fraction, lon, lat
FROM (
    SELECT feed_id, shape_id, true AS cut_flag, stop_id, fraction, snap_lon AS lon, snap_lat AS lat
    FROM snap_stops
    UNION ALL BY NAME
    SELECT *, false AS cut_flag FROM shape_vertices SEMI JOIN snap_stops USING (feed_id, shape_id)
)
