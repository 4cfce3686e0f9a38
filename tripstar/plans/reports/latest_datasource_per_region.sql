-- uses: trip_ends
SELECT
    region, source_name AS latest_datasource, datasource_id, e.id AS trip_id,
    datetime AS latest_datetime
FROM trip_ends e LEFT JOIN dim_datasource s ON s.id = datasource_id
WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region ORDER BY datetime DESC, datasource_id, e.id) = 1
