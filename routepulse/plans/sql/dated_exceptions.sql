-- Exceptions whose date has the right form, with that date parsed.
SELECT feed_id, CAST(try_strptime("date", '%Y%m%d') AS DATE) AS service_date, service_id, exception_type
FROM calendar_dates
WHERE service_id IS NOT NULL AND regexp_full_match("date", '[0-9]{8}')
