-- The services that run on each requested date.
-- uses: running_services weekly_services
-- dates: service_days
SELECT r.*, w.service_id IS NOT NULL AS regular
FROM running_services r LEFT JOIN weekly_services w USING (feed_id, service_date, service_id)
