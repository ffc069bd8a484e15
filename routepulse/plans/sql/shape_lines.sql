-- Each shape as a line.
-- uses: measured_vertices
SELECT feed_id, shape_id, CAST(count(*) AS INT) AS npoints, whole / 1e20 AS length_deg,
    list({'lon': lon, 'lat': lat} ORDER BY vertex_no) AS "geometry"
FROM measured_vertices
GROUP BY ALL
