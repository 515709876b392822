-- The latest scores, highest first.
-- uses: latest_metrics
SELECT (row_number() OVER (ORDER BY congestion_score DESC, airport_icao))::INT AS row_no, name AS airport,
    congestion_score,
    CASE
        WHEN congestion_score >= 70 THEN 'red' WHEN congestion_score >= 50 THEN 'orange'
        WHEN congestion_score >= 30 THEN 'yellow' ELSE 'green'
    END AS band
FROM latest_metrics
