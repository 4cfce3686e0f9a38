SELECT 'dim_location' AS table_name, id, region AS label FROM dim_location
WHERE id NOT IN (SELECT unnest([location_orig_id, location_dest_id]) FROM fact_trips)
UNION ALL
SELECT 'dim_datasource', id, source_name FROM dim_datasource
WHERE id NOT IN (SELECT datasource_id FROM fact_trips)
