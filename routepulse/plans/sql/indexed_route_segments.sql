-- The lines between consecutive stops, which do not depend on how paths are cut into pieces.
-- uses: route_segments
SELECT * FROM route_segments
