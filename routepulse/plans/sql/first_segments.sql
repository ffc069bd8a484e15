-- The representative segment of each stop pair on each chosen date.
-- uses: route_segments
SELECT *, count(*) OVER pair AS nsegments
FROM route_segments
WINDOW pair AS (PARTITION BY feed_id, service_date, start_id, end_id)
QUALIFY row_number() OVER (pair ORDER BY shape_id, seq, route_id, dir) = 1
