-- uses: staged
WITH keyed AS (
    SELECT
        row_seq,
        (SELECT min(id) FROM dim_location
            WHERE longitude = origin_longitude AND latitude = origin_latitude) AS location_orig_id,
        (SELECT min(id) FROM dim_location
            WHERE longitude = destin_longitude AND latitude = destin_latitude) AS location_dest_id,
        (SELECT min(id) FROM dim_datasource WHERE source_name = datasource) AS datasource_id,
        datetime
    FROM staged
)
SELECT
    *,
    location_orig_id IS NOT NULL AND location_dest_id IS NOT NULL
        AND datasource_id IS NOT NULL AS resolved
FROM keyed
