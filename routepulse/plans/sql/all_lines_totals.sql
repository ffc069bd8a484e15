-- The totals of the line layer as a numbered report.
-- uses: segment_frequency first_segments
SELECT t.feed_id, start_stop_id, end_stop_id, seg_nm AS segment_name, dir AS direction_id,
    seq AS stop_sequence, ntrips, frequency, 1440 // ntrips AS min_per_trip,
    row_number() OVER (PARTITION BY t.feed_id ORDER BY dir, seq, start_stop_id, end_stop_id) AS sort_no
FROM segment_frequency t
JOIN first_segments s ON s.feed_id = t.feed_id AND start_id = start_stop_id AND end_id = end_stop_id
WHERE t.direction_id = 'NA'
