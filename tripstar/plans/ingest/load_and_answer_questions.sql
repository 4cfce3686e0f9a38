-- uses: ingest_landing_stream as facts
WITH ends AS (
    SELECT origin_region AS region, source_name, datasource_id, datetime FROM facts
    UNION ALL
    SELECT destination_region, source_name, datasource_id, datetime FROM facts
    WHERE location_dest_id <> location_orig_id
), busiest AS (
    SELECT region FROM ends GROUP BY region ORDER BY count(*) DESC, region NULLS LAST LIMIT 2
), newest AS (
    SELECT * FROM ends JOIN busiest USING (region) WHERE datetime IS NOT NULL
    ORDER BY datetime DESC, region, datasource_id LIMIT 1
)
SELECT
    'latest_datasource' AS question, region, source_name, datasource_id,
    datetime::DATE AS latest_datetime
FROM newest
UNION
SELECT 'datasource_regions', region, source_name, datasource_id, NULL
FROM ends WHERE source_name = 'cheap_mobile'
