-- Service per grid cell.
-- uses: placed_calls
SELECT CAST(floor(round(lon * 1e6) / 10000) AS INT) AS cell_x,
    CAST(floor(round(lat * 1e6) / 10000) AS INT) AS cell_y,
    count(DISTINCT feed_id) AS nfeeds, count(DISTINCT (feed_id, stop_id)) AS nstops,
    count(DISTINCT (feed_id, trip_id)) AS ntrips, count(DISTINCT (feed_id, trip_id)) / 24 AS frequency
FROM placed_calls
GROUP BY ALL
