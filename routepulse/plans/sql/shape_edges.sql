-- The edges of all shapes.
-- uses: numbered_vertices
SELECT feed_id, shape_id, lat AS start_lat, lon AS start_lng, seq, next_lat AS end_lat, next_lon AS end_lng
FROM numbered_vertices
WHERE next_lon IS NOT NULL
