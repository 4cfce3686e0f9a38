-- uses: trip_ends
SELECT
    datasource_id,
    source_name,
    region,
    count(DISTINCT e.id) AS trips,
    min(datetime) AS first_seen,
    max(datetime) AS last_seen,
    count(DISTINCT datetime::DATE) AS active_days
FROM trip_ends e LEFT JOIN dim_datasource s ON s.id = datasource_id
GROUP BY ALL
