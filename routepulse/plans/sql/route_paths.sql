-- The distinct segments of each route and direction, under the line layer's names.
-- uses: route_segments
SELECT DISTINCT feed_id, service_date, route_id, Bus_Num AS route_short_name,
    CAST(dir AS VARCHAR) AS direction_id, seg_nm AS segment_name, start_nm AS start_stop_name,
    end_nm AS end_stop_name, start_id AS start_stop_id, end_id AS end_stop_id, seg_id AS segment_id,
    "geometry"
FROM route_segments
