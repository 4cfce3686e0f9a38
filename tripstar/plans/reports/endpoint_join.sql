-- uses: trip_ends
SELECT e.id AS trip_id, location_id, region, datetime, datasource_id, source_name
FROM trip_ends e LEFT JOIN dim_datasource s ON s.id = datasource_id
