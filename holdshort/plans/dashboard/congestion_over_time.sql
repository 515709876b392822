-- The mean score per window end and airport name over the last hour.
-- uses: message_metrics
SELECT window_end AS time, name AS metric, avg(congestion_score) AS congestion
FROM message_metrics JOIN airports ON icao_code = airport_icao
WHERE (SELECT max(ts) FROM state_vectors) - window_end BETWEEN INTERVAL 0 HOUR AND INTERVAL 1 HOUR
GROUP BY ALL
