-- Pairs of routes with links in common.
-- uses: route_segments
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id, route_id) AS nlinks
    FROM (SELECT DISTINCT feed_id, route_id, start_id, end_id FROM route_segments WHERE start_id <> end_id)
)
SELECT *, shared_links / (links_a + links_b - shared_links) AS overlap
FROM (
    SELECT feed_id, a.route_id AS route_a, b.route_id AS route_b, a.nlinks AS links_a,
        b.nlinks AS links_b, count(*) AS shared_links
    FROM links a JOIN links b USING (feed_id, start_id, end_id)
    WHERE a.route_id < b.route_id
    GROUP BY ALL
)
