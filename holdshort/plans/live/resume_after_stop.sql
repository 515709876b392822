-- The four tables per window, as an uninterrupted run leaves them.
-- uses: message_metrics, message_inbound, message_holding
SELECT airport_icao, window_start, congestion_score, 1::BIGINT AS history_rows, congestion_score AS history_score,
    coalesce(i.aircraft, 0) AS inbound_rows, coalesce(h.aircraft, 0) AS holding_rows,
    coalesce(h.held, 0) AS holding_minutes
FROM message_metrics
LEFT JOIN (
    SELECT airport_icao, date_trunc('minute', last_seen) AS window_start, count(*) AS aircraft
    FROM message_inbound GROUP BY ALL
) i USING (airport_icao, window_start)
LEFT JOIN (
    SELECT airport_icao, date_trunc('minute', last_seen) AS window_start, count(*) AS aircraft,
        sum(holding_duration_min) AS held
    FROM message_holding GROUP BY ALL
) h USING (airport_icao, window_start)
