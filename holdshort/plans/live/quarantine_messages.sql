-- The messages that give no observation, with the first reason that applies.
-- uses: stream_enrich_messages
SELECT seq, m.ts, topic_partition,
    CASE
        WHEN p.ts IS NULL THEN 'unreadable'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'bad_position'
        ELSE 'no_airport'
    END AS reason,
    CASE WHEN p.ts IS NULL THEN payload END AS payload
FROM state_vectors m
LEFT JOIN flat_reports p USING (seq)
ANTI JOIN stream_enrich_messages USING (seq)
