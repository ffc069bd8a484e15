-- Every date that any calendar row or exception covers.
-- uses: calendar_spans dated_exceptions
SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS service_date
FROM (SELECT DISTINCT first_day, last_day FROM calendar_spans)
UNION
SELECT service_date FROM dated_exceptions WHERE service_date IS NOT NULL
