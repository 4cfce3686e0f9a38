-- uses: numeric_locations
SELECT
    o.cell_x AS origin_x,
    o.cell_y AS origin_y,
    d.cell_x AS destination_x,
    d.cell_y AS destination_y,
    hour(datetime)::INT AS hour,
    count(*) AS trips,
    count(DISTINCT datasource_id) AS datasources,
    min(f.id) AS first_trip_id
FROM fact_trips f
JOIN numeric_locations o ON o.id = f.location_orig_id
JOIN numeric_locations d ON d.id = f.location_dest_id
WHERE datetime IS NOT NULL
GROUP BY ALL
