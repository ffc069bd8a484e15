-- The ten busiest bus stops per feed and window.
-- uses: stop_frequency_by_window
SELECT feed_id, cutoff_set, window_idx,
    CAST(row_number() OVER (one_window ORDER BY ntrips DESC, stop_id) AS INT) AS place,
    "window", stop_id, stop_name, ntrips, ntrips / sum(ntrips) OVER one_window AS "share"
FROM stop_frequency_by_window
WINDOW one_window AS (PARTITION BY feed_id, cutoff_set, window_idx)
QUALIFY place <= 10
