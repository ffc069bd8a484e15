-- Each route's trips with and without exceptions, once all have arrived.
-- uses: routed_trips weekly_services running_services
-- dates: service_days
SELECT feed_id, route_id, service_date, count(planned) AS regular_trips,
    count(*) - count(planned) AS added_trips, count(*) - count(runs) AS cancelled_trips,
    count(runs) AS ntrips
FROM (SELECT *, true AS planned FROM weekly_services)
FULL JOIN (SELECT *, true AS runs FROM running_services) USING (feed_id, service_date, service_id)
JOIN routed_trips USING (feed_id, service_id)
GROUP BY ALL
