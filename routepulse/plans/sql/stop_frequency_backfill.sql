-- Bus service per stop on every requested date.
-- uses: bus_stop_frequency
-- dates: service_days
SELECT * FROM bus_stop_frequency
