WITH moved AS (
    SELECT id, min(id) OVER (PARTITION BY longitude, latitude) AS survivor
    FROM dim_location
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
    QUALIFY id <> survivor
)
SELECT
    f.id,
    coalesce(o.survivor, location_orig_id) AS location_orig_id,
    coalesce(d.survivor, location_dest_id) AS location_dest_id,
    datasource_id,
    datetime,
    o.id IS NOT NULL OR d.id IS NOT NULL AS repointed
FROM fact_trips f
LEFT JOIN moved o ON o.id = f.location_orig_id
LEFT JOIN moved d ON d.id = f.location_dest_id
