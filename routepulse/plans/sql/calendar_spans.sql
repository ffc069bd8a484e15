-- Calendar rows whose dates have the right form, with those dates parsed.
SELECT *,
    CAST(try_strptime(start_date, '%Y%m%d') AS DATE) AS first_day,
    CAST(try_strptime(end_date, '%Y%m%d') AS DATE) AS last_day
FROM calendar
WHERE service_id IS NOT NULL
    AND regexp_full_match(start_date, '[0-9]{8}') AND regexp_full_match(end_date, '[0-9]{8}')
