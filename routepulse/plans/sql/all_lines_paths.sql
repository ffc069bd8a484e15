-- The segment that draws each stop pair's total, under the line layer's names.
-- uses: first_segments
SELECT feed_id, service_date, 'ALL_LINES' AS route_id, 'All lines' AS route_short_name,
    'NA' AS direction_id, seg_nm AS segment_name, start_nm AS start_stop_name, end_nm AS end_stop_name,
    start_id AS start_stop_id, end_id AS end_stop_id, seg_id AS segment_id, "geometry"
FROM first_segments
