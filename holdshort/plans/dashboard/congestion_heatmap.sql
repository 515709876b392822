-- The latest scores as map points.
-- uses: latest_metrics
SELECT name, latitude, longitude, congestion_score FROM latest_metrics
