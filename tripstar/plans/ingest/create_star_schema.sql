SELECT
    'dim_location' AS table_name, count(*) AS row_count, min(id) AS lowest_id, max(id) AS highest_id
FROM dim_location
UNION ALL
SELECT 'dim_datasource', count(*), min(id), max(id) FROM dim_datasource
UNION ALL
SELECT 'fact_trips', count(*), min(id), max(id) FROM fact_trips
UNION ALL
SELECT 'dim_time', 5479, 1, 5479
