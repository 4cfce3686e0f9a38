WITH all_rows AS (
    SELECT 'import_locations' AS table_name, id, [region, latitude, longitude] AS content
    FROM import_locations
    UNION ALL
    SELECT 'import_datasources', id, [source_name] FROM import_datasources
    UNION ALL
    SELECT
        'import_facts', id,
        [location_orig_id::TEXT, location_dest_id::TEXT, datasource_id::TEXT, datetime::TEXT]
    FROM import_facts
)
SELECT
    table_name,
    id,
    CASE WHEN id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem,
    count(*) AS row_count,
    count(DISTINCT content) AS distinct_rows
FROM all_rows
GROUP BY table_name, id
HAVING id IS NULL OR count(*) > 1
