-- Every stop_times row with its clock texts read.
SELECT * EXCLUDE (seconds), seconds[1] AS arrival_s, seconds[2] AS departure_s,
    seconds[1] IS NULL AND coalesce(trim(arrival_time, ' '), '') <> ''
        OR seconds[2] IS NULL AND coalesce(trim(departure_time, ' '), '') <> '' AS malformed
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(clock, '[0-9]{1,3}:[0-5][0-9]:[0-5][0-9]') THEN
            try_cast(split_part(clock, ':', 1) AS BIGINT) * 3600
            + try_cast(split_part(clock, ':', 2) AS BIGINT) * 60
            + try_cast(split_part(clock, ':', 3) AS BIGINT) END
        FOR clock IN [trim(arrival_time, ' '), trim(departure_time, ' ')]
    ] AS seconds
    FROM stop_times
)
