-- Each shape's distinct valid points in order, with the point that follows.
SELECT *, CAST(row_number() OVER along - 1 AS INT) AS vertex_no,
    lead(lon) OVER along AS next_lon, lead(lat) OVER along AS next_lat
FROM (
    SELECT DISTINCT feed_id, shape_id, shape_pt_sequence AS seq, shape_pt_lon AS lon, shape_pt_lat AS lat
    FROM shapes
    WHERE shape_id IS NOT NULL AND shape_pt_sequence IS NOT NULL
        AND abs(shape_pt_lon) <= 180 AND abs(shape_pt_lat) <= 90
)
WINDOW along AS (PARTITION BY feed_id, shape_id ORDER BY seq, lon, lat)
