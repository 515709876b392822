-- The runs of failed polls per poller.
WITH polls AS (
    SELECT *, count(*) FILTER (http_status = 200) OVER feed AS successes, lead(polled_at) OVER feed AS next_poll
    FROM (SELECT DISTINCT snapshot_id, feed_id, polled_at, http_status FROM poll_snapshots)
    WINDOW feed AS (PARTITION BY feed_id ORDER BY polled_at, snapshot_id)
)
SELECT feed_id, first(snapshot_id ORDER BY polled_at, snapshot_id) AS first_snapshot_id, min(polled_at) AS started_at,
    count(*) AS failed_polls, count(*) FILTER (http_status = 429) AS rate_limited,
    last(next_poll ORDER BY polled_at, snapshot_id) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS outage_s
FROM polls
WHERE http_status IS DISTINCT FROM 200
GROUP BY feed_id, successes
