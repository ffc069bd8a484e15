-- The day's bus calls by whether the stop layer counts them.
-- uses: stop_events stop_points
SELECT *, ncalls / sum(ncalls) OVER (PARTITION BY feed_id) AS "share"
FROM (
    SELECT c.feed_id,
        CASE WHEN route_short_name IS NULL THEN 'unnamed_route'
            WHEN departure_s IS NULL THEN 'untimed'
            WHEN departure_s >= 172800 THEN 'too_late'
            WHEN s.stop_id IS NULL THEN 'unknown_stop'
            ELSE 'counted' END AS outcome,
        count(*) AS ncalls, count(DISTINCT c.stop_id) AS nstops
    FROM stop_events c LEFT JOIN stop_points s USING (feed_id, stop_id)
    WHERE is_bus
    GROUP BY ALL
)
