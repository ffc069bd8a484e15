-- Each vertex with the fraction of its line before it.
-- uses: measured_vertices
SELECT feed_id, shape_id, vertex_no, lon, lat, if(whole = 0, 0, behind / whole) AS fraction
FROM measured_vertices
