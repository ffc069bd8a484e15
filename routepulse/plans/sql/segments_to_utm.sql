-- Each segment point on its feed's grid, with Krüger's coefficients for WGS-84 written out.
-- uses: route_segments utm_zone
WITH points AS (
    SELECT feed_id, shape_id, route_id, dir, seq, start_id, epsg, "zone",
        CAST(generate_subscripts("geometry", 1) - 1 AS INT) AS point_no, unnest("geometry") AS p
    FROM route_segments JOIN utm_zone USING (feed_id)
), spherical AS (
    SELECT *, radians(p.lon - (6 * "zone" - 183)) AS l,
        sinh(atanh(sin(radians(p.lat)))
            - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(p.lat)))) AS t,
        atan2(t, cos(l)) AS xi, asinh(sin(l) / sqrt(t * t + cos(l) ^ 2)) AS eta,
        [8.377318206244698e-4, 7.608527773572307e-7, 1.197645503329453e-9, 2.429170607201359e-12] AS alphas
    FROM points
)
SELECT feed_id, shape_id, route_id, dir, seq, start_id, point_no, epsg,
    500000 + 0.9996e0 * 6367449.145823415
        * (eta + list_sum([a * cos(2 * j * xi) * sinh(2 * j * eta) FOR a, j IN alphas])) AS easting,
    if(epsg > 32700, 1e7, 0) + 0.9996e0 * 6367449.145823415
        * (xi + list_sum([a * sin(2 * j * xi) * cosh(2 * j * eta) FOR a, j IN alphas])) AS northing
FROM spherical
