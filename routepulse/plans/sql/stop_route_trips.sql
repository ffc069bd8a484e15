-- Bus trips per stop and line.
-- uses: counted_calls
WITH by_line AS (
    SELECT feed_id, stop_id, route_short_name, count(DISTINCT trip_id) AS ntrips
    FROM counted_calls WHERE is_bus GROUP BY ALL
)
SELECT * FROM by_line JOIN (
    SELECT feed_id, stop_id, CAST(sum(ntrips) AS BIGINT) AS stop_ntrips,
        string_agg(route_short_name, ', ' ORDER BY route_short_name) AS lines
    FROM by_line GROUP BY ALL
) USING (feed_id, stop_id)
