-- One history point per airport and time, preferring the metrics, with what was wrong.
WITH written AS (
    SELECT *, count(*) OVER (PARTITION BY airport_icao, ts) AS copies FROM stored_history
    QUALIFY row_number() OVER (PARTITION BY airport_icao, ts ORDER BY history_id DESC) = 1
), scored AS (
    SELECT *, window_end AS ts FROM stored_metrics WHERE congestion_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport_icao, window_end ORDER BY window_start DESC) = 1
)
SELECT airport_icao, ts, coalesce(s.congestion_score, w.congestion_score) AS congestion_score,
    if(window_end IS NULL, w.inbound_count, s.inbound_count)::BIGINT AS inbound_count,
    if(window_end IS NULL, w.holding_count, s.holding_count)::BIGINT AS holding_count,
    coalesce(copies, 0) AS rows_before,
    CASE
        WHEN copies IS NULL THEN 'missing' WHEN window_end IS NULL THEN 'orphan'
        WHEN s.congestion_score <> w.congestion_score THEN 'differs' WHEN copies > 1 THEN 'repeated' ELSE 'ok'
    END AS finding
FROM written w FULL JOIN scored s USING (airport_icao, ts)
