-- Deliveries per day of publication, once all have arrived.
SELECT CAST(make_timestamp(epoch_us(published_at)) AS DATE) AS published_day, count(*) AS ndeliveries,
    count(DISTINCT (feed_id, published_at, "content")) AS ndistinct,
    count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400e6) AS nlate,
    CAST(coalesce(sum(octet_length("content")), 0) AS BIGINT) AS nbytes
FROM feed_archives
GROUP BY ALL
