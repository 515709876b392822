-- A score for every minute of each airport's active day, with a moving mean and the change since yesterday.
-- uses: scored_windows
WITH scores AS (
    SELECT airport_icao, date_trunc('minute', window_start) AS minute_start, avg(congestion_score) AS score
    FROM scored_windows GROUP BY ALL
), grid AS (
    SELECT airport_icao,
        unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
    FROM scores GROUP BY airport_icao, scores.minute_start::DATE
)
SELECT airport_icao, minute_start, coalesce(s.score, 0) AS score, s.score IS NULL AS filled,
    (
        SELECT coalesce(sum(r.score), 0) / 15 FROM scores r
        WHERE r.airport_icao = g.airport_icao
            AND r.minute_start BETWEEN g.minute_start - INTERVAL 14 MINUTE AND g.minute_start
    ) AS mean_15_min,
    coalesce(s.score, 0) - (
        SELECT coalesce(sum(r.score), 0) FROM scores r
        WHERE r.airport_icao = g.airport_icao AND r.minute_start = g.minute_start - INTERVAL 24 HOUR
    ) AS day_change
FROM grid g LEFT JOIN scores s USING (airport_icao, minute_start)
