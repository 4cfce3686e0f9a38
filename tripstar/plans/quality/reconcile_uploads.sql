-- uses: accepted
WITH sent AS (
    SELECT
        datasource AS source_name, datetime,
        origin_longitude, origin_latitude, destin_longitude, destin_latitude
    FROM accepted
), stored AS (
    SELECT source_name, datetime, o.longitude, o.latitude, d.longitude AS x, d.latitude AS y
    FROM fact_trips
    LEFT JOIN dim_location o ON o.id = location_orig_id
    LEFT JOIN dim_location d ON d.id = location_dest_id
    LEFT JOIN dim_datasource s ON s.id = datasource_id
), sides AS (
    SELECT 'sent' AS side, * FROM sent
    UNION ALL
    SELECT 'stored', * FROM stored
    UNION ALL
    SELECT 'both', * FROM (FROM sent INTERSECT ALL FROM stored)
)
SELECT
    source_name,
    datetime::DATE AS trip_date,
    count(*) FILTER (side = 'sent') AS uploaded_trips,
    count(*) FILTER (side = 'stored') AS stored_trips,
    count(*) FILTER (side = 'both') AS matched_trips,
    uploaded_trips - matched_trips AS missing_trips,
    stored_trips - matched_trips AS surplus_trips
FROM sides
GROUP BY source_name, trip_date
