-- Bus service per operator, per feed and in all.
-- uses: route_vehicle_km
SELECT "level", feed_id, agency_id,
    (SELECT min(agency_name) FROM agency a WHERE "level" = 'agency'
        AND a.feed_id = sums.feed_id AND a.agency_id IS NOT DISTINCT FROM sums.agency_id) AS agency_name,
    nroutes, ntrips, vehicle_km
FROM (
    SELECT CASE grouping(feed_id, agency_id) WHEN 0 THEN 'agency' WHEN 1 THEN 'feed' ELSE 'all' END AS "level",
        feed_id, agency_id, count(*) AS nroutes, CAST(sum(ntrips) AS BIGINT) AS ntrips,
        sum(vehicle_km) AS vehicle_km
    FROM route_vehicle_km
    GROUP BY ROLLUP (feed_id, agency_id)
) sums
WHERE nroutes > 0
