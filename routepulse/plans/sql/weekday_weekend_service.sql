-- Monday's buses against the weekend's.
-- uses: counted_calls stop_points
-- dates: long_weekend
SELECT * EXCLUDE (on_monday, on_weekend),
    (saturday_trips + sunday_trips) / nullif(2 * monday_trips, 0) AS weekend_ratio,
    list_sort([n FOR n IN on_monday IF NOT list_contains(on_weekend, n)]) AS weekday_only_lines
FROM (
    SELECT feed_id, stop_id,
        count(DISTINCT trip_id) FILTER (isodow(service_date) = 6) AS saturday_trips,
        count(DISTINCT trip_id) FILTER (isodow(service_date) = 7) AS sunday_trips,
        count(DISTINCT trip_id) FILTER (isodow(service_date) = 1) AS monday_trips,
        coalesce(list(DISTINCT route_short_name) FILTER (isodow(service_date) = 1), []) AS on_monday,
        coalesce(list(DISTINCT route_short_name) FILTER (isodow(service_date) > 1), []) AS on_weekend
    FROM counted_calls SEMI JOIN stop_points USING (feed_id, stop_id)
    WHERE is_bus
    GROUP BY ALL
)
