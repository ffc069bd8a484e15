-- The timetable tables with the rows of other publishers added, under their usual names.
stops AS (FROM main.stops UNION ALL BY NAME SELECT * EXCLUDE (row_id) FROM partner_stops),
stop_times AS (FROM main.stop_times UNION ALL BY NAME SELECT * EXCLUDE (row_id) FROM partner_stop_times),
trips AS (
    FROM main.trips UNION ALL BY NAME
    SELECT * EXCLUDE (row_id, routes, calendar, calendar_dates) FROM partner_trips),
routes AS (
    FROM main.routes UNION ALL BY NAME
    SELECT feed_id, unnest(routes, recursive := true) FROM partner_trips),
calendar AS (
    FROM main.calendar UNION ALL BY NAME
    SELECT feed_id, unnest(calendar, recursive := true) FROM partner_trips),
calendar_dates AS (
    FROM main.calendar_dates UNION ALL BY NAME
    SELECT feed_id, unnest(calendar_dates, recursive := true) FROM partner_trips)
