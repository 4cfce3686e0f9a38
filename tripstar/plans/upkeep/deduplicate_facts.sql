SELECT
    min(id) AS id, location_orig_id, location_dest_id, datasource_id, datetime, count(*) AS copies
FROM fact_trips WHERE datetime IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT *, 1 FROM fact_trips WHERE datetime IS NULL
