-- Weekly and added services on the chosen dates, less the removed ones.
-- uses: weekly_services dated_exceptions chosen_dates
(
    SELECT feed_id, service_date, service_id FROM weekly_services
    UNION
    SELECT feed_id, service_date, service_id
    FROM dated_exceptions SEMI JOIN chosen_dates USING (service_date)
    WHERE exception_type = 1
)
EXCEPT
SELECT feed_id, service_date, service_id FROM dated_exceptions WHERE exception_type = 2
