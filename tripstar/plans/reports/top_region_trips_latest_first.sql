-- uses: trip_ends, busiest_regions
SELECT
    row_number() OVER (
        ORDER BY datetime DESC NULLS FIRST, region, datasource_id, e.id, location_id
    ) AS row_no,
    e.id AS trip_id, location_id, region, datetime, datasource_id, source_name
FROM trip_ends e
JOIN busiest_regions USING (region)
LEFT JOIN dim_datasource s ON s.id = datasource_id
