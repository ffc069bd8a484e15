-- Each trip on each chosen date on which it runs.
-- uses: routed_trips running_services
SELECT * FROM routed_trips JOIN running_services USING (feed_id, service_id)
