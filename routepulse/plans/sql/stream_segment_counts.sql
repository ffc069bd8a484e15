-- Bus hops per stop pair, once all calls have arrived.
-- uses: trip_hops
SELECT feed_id, start_stop_id, end_stop_id, count(*) AS nhops FROM trip_hops WHERE is_bus GROUP BY ALL
