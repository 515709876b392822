-- The landed records inside the Alpine box as flat reports, in the order of their snapshots.
-- uses: read_snapshots
SELECT row_number() OVER (ORDER BY snapshot_id, record_no) AS seq, *,
    location.lat AS latitude, location.lon AS longitude
FROM read_snapshots
WHERE latitude BETWEEN 45 AND 49 AND longitude BETWEEN 6 AND 17
