-- Each end of a raw trip that has a point. Role 0 is the origin.
-- uses: staged
SELECT
    upload_id, row_seq, region, 0 AS role,
    origin_longitude AS longitude, origin_latitude AS latitude
FROM staged WHERE origin_longitude IS NOT NULL
UNION ALL
SELECT upload_id, row_seq, region, 1, destin_longitude, destin_latitude
FROM staged WHERE destin_longitude IS NOT NULL
