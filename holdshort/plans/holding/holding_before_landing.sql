-- Per landing, the episodes of the half hour before it and the airport's last complete score.
-- uses: runway_movements, holding_episodes, airport_window_metrics
SELECT l.seq AS landing_seq, l.icao24, l.airport_icao, l.ts AS landed_at, count(e.icao24) AS episodes,
    coalesce(sum(holding_duration_min), 0) AS holding_minutes, congestion_score AS last_score
FROM runway_movements l
ASOF LEFT JOIN airport_window_metrics m ON m.airport_icao = l.airport_icao AND m.window_end <= l.ts
LEFT JOIN holding_episodes e ON e.icao24 = l.icao24 AND e.airport_icao = l.airport_icao
    AND e.last_seen BETWEEN l.ts - INTERVAL 30 MINUTE AND l.ts
WHERE movement = 'landing'
GROUP BY ALL
