WITH names AS (
    SELECT
        unnest(['region', 'origin_coord', 'destination_coord', 'datetime', 'datasource']) AS name,
        unnest(range(5)) AS place
), counts AS (
    SELECT place, nullif(text, '') AS value, count(*) AS n
    FROM (
        SELECT
            unnest([region, origin_coord, destination_coord, datetime, datasource]) AS text,
            unnest(range(5)) AS place
        FROM raw_trips
    )
    GROUP BY ALL
)
SELECT
    name AS column_name,
    (SELECT count(*) FROM raw_trips) AS row_count,
    coalesce(max(n) FILTER (value IS NULL), 0) AS missing,
    count(value) AS distinct_values,
    min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN counts USING (place)
GROUP BY name
