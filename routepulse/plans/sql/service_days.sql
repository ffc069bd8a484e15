-- The valid requested dates.
SELECT service_date, strftime(service_date, '%Y%m%d') AS date_key,
    lower(dayname(service_date)) AS weekday, count(*) AS nrequests
FROM (
    SELECT try_cast(date_text AS DATE) AS service_date FROM date_requests
    WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
WHERE year(service_date) > 0
GROUP BY service_date
