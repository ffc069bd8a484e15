-- The trips of the day.
-- uses: running_trips
SELECT * EXCLUDE (service_date) FROM running_trips
