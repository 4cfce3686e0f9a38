-- The stored facts with their members' labels.
SELECT f.*, o.region AS origin_region, d.region AS destination_region, source_name
FROM fact_trips f
LEFT JOIN dim_location o ON o.id = location_orig_id
LEFT JOIN dim_location d ON d.id = location_dest_id
LEFT JOIN dim_datasource s ON s.id = datasource_id
