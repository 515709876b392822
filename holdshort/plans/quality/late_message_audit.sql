-- How far the messages of each partition and minute lie behind those that arrived before them.
WITH delays AS (
    SELECT *, greatest(0, (epoch_us(max(ts) OVER earlier) - epoch_us(ts)) / 1e6) AS lateness
    FROM state_vectors
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic_partition, date_trunc('minute', ts) AS minute_start, count(*) AS messages,
    count(*) FILTER (lateness > 0) AS out_of_order, count(*) FILTER (lateness > 60) AS over_1_min,
    count(*) FILTER (lateness > 120) AS over_2_min, count(*) FILTER (lateness > 600) AS over_10_min,
    max(lateness) AS max_lateness_s
FROM delays
GROUP BY ALL
