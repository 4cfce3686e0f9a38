WITH orphans AS (
    SELECT 'location_orig_id' AS column_name, location_orig_id AS missing_id, f.id
    FROM import_facts f ANTI JOIN import_locations m ON m.id = location_orig_id
    UNION ALL
    SELECT 'location_dest_id', location_dest_id, f.id
    FROM import_facts f ANTI JOIN import_locations m ON m.id = location_dest_id
    UNION ALL
    SELECT 'datasource_id', datasource_id, f.id
    FROM import_facts f ANTI JOIN import_datasources m ON m.id = datasource_id
)
SELECT column_name, missing_id, count(*) AS fact_rows, min(id) AS first_fact_id
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
