SELECT
    f.id,
    nullif(o.region, '') AS region,
    'POINT (' || o.longitude || ' ' || o.latitude || ')' AS origin_coord,
    'POINT (' || d.longitude || ' ' || d.latitude || ')' AS destination_coord,
    replace(strftime(f.datetime, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS datetime,
    nullif(s.source_name, '') AS datasource
FROM fact_trips f
LEFT JOIN dim_location o ON o.id = f.location_orig_id
LEFT JOIN dim_location d ON d.id = f.location_dest_id
LEFT JOIN dim_datasource s ON s.id = f.datasource_id
