-- Per minute, the mean score of every tracked airport name in code point order.
WITH means AS (
    SELECT date_trunc('minute', ts) AS time, name, avg(congestion_score) AS score
    FROM stored_history JOIN airports ON icao_code = airport_icao
    WHERE tracked_ordinal IS NOT NULL
    GROUP BY ALL
), by_minute AS (
    SELECT time, map(list(name), list(score)) AS scores,
        (SELECT list(DISTINCT name ORDER BY name) FROM airports WHERE tracked_ordinal IS NOT NULL) AS series
    FROM means GROUP BY time
)
SELECT time, [scores[name] FOR name IN series] AS congestion FROM by_minute
