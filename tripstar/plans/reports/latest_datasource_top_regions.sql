-- uses: trip_ends, busiest_regions
WITH newest AS (
    SELECT * FROM trip_ends JOIN busiest_regions USING (region) WHERE datetime IS NOT NULL
    ORDER BY datetime DESC, region, datasource_id LIMIT 1
)
SELECT source_name AS latest_datasource, datasource_id, region, datetime::DATE AS latest_datetime
FROM newest JOIN dim_datasource s ON s.id = datasource_id
