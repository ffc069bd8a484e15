-- The calls that whole-day frequencies count.
-- uses: running_calls
SELECT * FROM running_calls WHERE route_short_name IS NOT NULL AND departure_s < 172800
