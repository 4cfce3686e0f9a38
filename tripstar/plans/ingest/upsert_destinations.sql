-- uses: unseen_points
SELECT id, region, latitude, longitude, false AS is_new FROM dim_location
UNION ALL
SELECT highest_id + row_number() OVER (ORDER BY row_seq), region, latitude, longitude, true
FROM unseen_points WHERE role = 1
