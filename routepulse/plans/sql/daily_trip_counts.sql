-- Trips per feed and date.
-- uses: running_trips
-- dates: covered_dates
SELECT feed_id, service_date, count(*) AS ntrips, count(*) FILTER (is_bus) AS bus_trips,
    count(DISTINCT route_id) AS nroutes,
    row_number() OVER (PARTITION BY feed_id ORDER BY count(*) DESC, service_date) = 1 AS is_busiest
FROM running_trips
GROUP BY feed_id, service_date
