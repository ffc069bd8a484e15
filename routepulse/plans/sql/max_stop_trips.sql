-- Each feed's busiest bus stop.
-- uses: bus_stop_frequency
SELECT feed_id, ntrips AS max_ntrips, count(*) OVER (PARTITION BY feed_id, ntrips) AS nstops,
    stop_id, stop_name
FROM bus_stop_frequency
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY ntrips DESC, stop_id) = 1
