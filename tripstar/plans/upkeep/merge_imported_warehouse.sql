WITH usable_locations AS (
    SELECT * FROM import_locations
    QUALIFY count(id) OVER (PARTITION BY id) = 1 AND length(longitude) <= 25
        AND length(latitude) <= 25 AND coalesce(length(region), 0) <= 100
), usable_datasources AS (
    SELECT * FROM import_datasources
    QUALIFY count(id) OVER (PARTITION BY id) = 1 AND length(source_name) <= 255
), unique_facts AS (
    SELECT * FROM import_facts QUALIFY count(id) OVER (PARTITION BY id) = 1
), places AS (
    SELECT longitude, latitude, min(id) AS stored_id FROM dim_location GROUP BY ALL
    UNION ALL
    SELECT
        longitude,
        latitude,
        (SELECT coalesce(max(id), 0) FROM dim_location) + row_number() OVER (ORDER BY min(id))
    FROM usable_locations ANTI JOIN dim_location USING (longitude, latitude)
    GROUP BY longitude, latitude
), sources AS (
    SELECT source_name, min(id) AS stored_id FROM dim_datasource GROUP BY ALL
    UNION ALL
    SELECT
        source_name,
        (SELECT coalesce(max(id), 0) FROM dim_datasource) + row_number() OVER (ORDER BY min(id))
    FROM usable_datasources ANTI JOIN dim_datasource USING (source_name)
    GROUP BY source_name
), place_ids AS (
    SELECT id, stored_id FROM usable_locations JOIN places USING (longitude, latitude)
), source_ids AS (
    SELECT id, stored_id FROM usable_datasources JOIN sources USING (source_name)
)
SELECT
    (SELECT coalesce(max(id), 0) FROM fact_trips) + row_number() OVER (ORDER BY f.id) AS id,
    o.stored_id AS location_orig_id,
    d.stored_id AS location_dest_id,
    s.stored_id AS datasource_id,
    f.datetime,
    f.id AS import_id
FROM unique_facts f
JOIN place_ids o ON o.id = f.location_orig_id
JOIN place_ids d ON d.id = f.location_dest_id
JOIN source_ids s ON s.id = f.datasource_id
