-- The calls of the day.
-- uses: running_calls
SELECT * EXCLUDE (service_date) FROM running_calls
