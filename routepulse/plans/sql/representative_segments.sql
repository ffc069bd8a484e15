-- One segment per directed stop pair.
-- uses: first_segments
SELECT feed_id, start_id, end_id, shape_id, route_id, dir, seq, seg_id, seg_nm, nsegments, "geometry"
FROM first_segments
