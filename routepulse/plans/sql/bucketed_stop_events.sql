-- The calls of the day, which do not depend on how the tables are stored.
-- uses: stop_events
SELECT * FROM stop_events
