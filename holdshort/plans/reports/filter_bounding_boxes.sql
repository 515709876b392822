-- Reports inside any of three boxes, with the first box that holds them.
-- uses: flat_reports
SELECT seq, ts, id, latitude, longitude,
    CASE
        WHEN latitude BETWEEN 45.8389 AND 47.8229 AND longitude BETWEEN 5.9962 AND 10.5226 THEN 1
        WHEN latitude BETWEEN 45 AND 49 AND longitude BETWEEN 6 AND 17 THEN 2
        WHEN latitude BETWEEN 24.396308 AND 49.384358 AND longitude BETWEEN -124.848974 AND -66.885444 THEN 3
    END AS box_no
FROM flat_reports
WHERE box_no IS NOT NULL
