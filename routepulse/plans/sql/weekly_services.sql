-- The services whose weekly pattern covers a chosen date.
-- uses: calendar_spans chosen_dates
SELECT DISTINCT feed_id, service_date, service_id
FROM calendar_spans JOIN chosen_dates ON service_date BETWEEN first_day AND last_day
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)]
