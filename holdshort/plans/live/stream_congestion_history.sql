-- The stored history and one new point per window of the messages.
-- uses: message_metrics
SELECT airport_icao, window_end AS ts, congestion_score, inbound_count, holding_count, true AS is_new
FROM message_metrics
UNION ALL
SELECT airport_icao, ts, congestion_score, inbound_count, holding_count, false FROM stored_history
