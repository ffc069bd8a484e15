-- Every edge is clipped to every tile of its bounding box.
-- uses: segment_frequency
WITH points AS (
    SELECT feed_id, start_stop_id, end_stop_id, ntrips, i, (p.lon + 180) / 360 AS x,
        (1 - asinh(tan(radians(least(greatest(p.lat, -85.05), 85.05)))) / pi()) / 2 AS y
    FROM (
        SELECT *, unnest("geometry") AS p, generate_subscripts("geometry", 1) AS i
        FROM segment_frequency WHERE direction_id = 'NA')
), edges AS (
    SELECT feed_id, start_stop_id, end_stop_id, ntrips, zoom, 2 ** zoom AS side, a.x * side AS x,
        a.y * side AS y, (b.x - a.x) * side AS dx, (b.y - a.y) * side AS dy
    FROM points a JOIN points b USING (feed_id, start_stop_id, end_stop_id, ntrips), range(16) t(zoom)
    WHERE b.i = a.i + 1
), in_columns AS (
    SELECT *, unnest(generate_series(least(floor(least(x, x + dx)), side - 1)::INT,
        least(floor(greatest(x, x + dx)), side - 1)::INT)) AS tile_x
    FROM edges
), in_tiles AS (
    SELECT *, unnest(generate_series(floor(least(y, y + dy))::INT, floor(greatest(y, y + dy))::INT)) AS tile_y
    FROM in_columns
), clipped AS (
    SELECT *, (tile_x - x) / nullif(dx, 0) AS west, (tile_x + 1 - x) / nullif(dx, 0) AS east,
        (tile_y - y) / nullif(dy, 0) AS north, (tile_y + 1 - y) / nullif(dy, 0) AS south,
        256 * sqrt(dx * dx + dy * dy) * (least(1, greatest(west, east), greatest(north, south))
            - greatest(0, least(west, east), least(north, south))) AS pixels
    FROM in_tiles
)
SELECT zoom::INT AS zoom, tile_x::INT AS tile_x, tile_y::INT AS tile_y,
    count(DISTINCT (feed_id, start_stop_id, end_stop_id)) AS nsegments,
    count(DISTINCT feed_id) AS nfeeds, max(ntrips) AS max_ntrips, sum(pixels) AS length_px,
    sum(pixels * ntrips) AS trip_px
FROM clipped
WHERE pixels > 0
GROUP BY ALL
