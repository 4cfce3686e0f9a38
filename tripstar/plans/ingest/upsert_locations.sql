-- uses: unseen_points
SELECT id, region, latitude, longitude, false AS is_new FROM dim_location
UNION ALL
SELECT highest_id + row_number() OVER (ORDER BY role, row_seq), region, latitude, longitude, true
FROM (
    SELECT * FROM unseen_points QUALIFY role = min(role) OVER (PARTITION BY longitude, latitude)
)
