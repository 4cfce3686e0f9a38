-- uses: accepted
WITH trips AS (
    SELECT source_name, datetime, false AS added
    FROM fact_trips LEFT JOIN dim_datasource s ON s.id = datasource_id
    UNION ALL
    SELECT datasource, datetime, true FROM accepted
)
SELECT
    source_name,
    datetime::DATE AS trip_date,
    count(*) AS trips,
    count(*) FILTER (added) AS added_trips,
    CASE WHEN bool_and(added) THEN 'inserted' WHEN bool_or(added) THEN 'updated' ELSE 'unchanged'
    END AS change
FROM trips
GROUP BY ALL
