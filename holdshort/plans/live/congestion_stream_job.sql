-- Totals of the four tables per airport.
-- uses: message_metrics, message_inbound, message_holding
SELECT airport_icao, count(*) AS metric_rows, sum(congestion_score) AS score_sum, count(*) AS history_rows,
    max(window_end) AS last_history_ts,
    (SELECT count(*) FROM message_inbound WHERE airport_icao = m.airport_icao) AS inbound_rows,
    (SELECT count(*) FROM message_inbound WHERE airport_icao = m.airport_icao AND on_ground) AS on_ground_rows,
    (SELECT count(*) FROM message_holding WHERE airport_icao = m.airport_icao) AS holding_rows,
    (SELECT coalesce(sum(holding_duration_min), 0) FROM message_holding WHERE airport_icao = m.airport_icao)
        AS holding_minutes
FROM message_metrics m
GROUP BY airport_icao
