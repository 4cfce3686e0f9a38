WITH gone_locations AS (
    SELECT id FROM dim_location WHERE id IN (SELECT location_id FROM delete_requests)
), gone_datasources AS (
    SELECT id FROM dim_datasource WHERE id IN (SELECT datasource_id FROM delete_requests)
)
SELECT 'dim_location' AS table_name, id FROM dim_location ANTI JOIN gone_locations USING (id)
UNION ALL
SELECT 'dim_datasource', id FROM dim_datasource ANTI JOIN gone_datasources USING (id)
UNION ALL
SELECT 'fact_trips', id FROM fact_trips
WHERE location_orig_id NOT IN (SELECT id FROM gone_locations)
    AND location_dest_id NOT IN (SELECT id FROM gone_locations)
    AND datasource_id NOT IN (SELECT id FROM gone_datasources)
