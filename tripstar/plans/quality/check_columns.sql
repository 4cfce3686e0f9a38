SELECT
    'import_facts' AS table_name, 'location_orig_id' AS column_name, 'not_null' AS rule,
    count(*) AS rows_checked, count(*) - count(location_orig_id) AS violations
FROM import_facts
UNION ALL
SELECT 'import_facts', 'location_dest_id', 'not_null', count(*), count(*) - count(location_dest_id)
FROM import_facts
UNION ALL
SELECT 'import_facts', 'datasource_id', 'not_null', count(*), count(*) - count(datasource_id)
FROM import_facts
UNION ALL
SELECT 'import_locations', 'region', 'max_length', count(*), count(*) FILTER (len(region) > 100)
FROM import_locations
UNION ALL
SELECT 'import_locations', 'latitude', 'max_length', count(*), count(*) FILTER (len(latitude) > 25)
FROM import_locations
UNION ALL
SELECT
    'import_locations', 'longitude', 'max_length', count(*), count(*) FILTER (len(longitude) > 25)
FROM import_locations
UNION ALL
SELECT
    'import_datasources', 'source_name', 'max_length',
    count(*), count(*) FILTER (len(source_name) > 255)
FROM import_datasources
