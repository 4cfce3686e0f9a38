SELECT
    datasource_id,
    source_name,
    lag(datetime) OVER (PARTITION BY datasource_id ORDER BY datetime) AS silent_from,
    datetime AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM (SELECT DISTINCT datasource_id, datetime FROM fact_trips WHERE datetime IS NOT NULL)
LEFT JOIN dim_datasource s ON s.id = datasource_id
QUALIFY silent_until > silent_from + INTERVAL 24 HOUR
