SELECT id, source_name, false AS is_new FROM dim_datasource
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM dim_datasource) + row_number() OVER (ORDER BY min(row_seq)),
    datasource,
    true
FROM raw_trips ANTI JOIN dim_datasource ON datasource = source_name
WHERE length(datasource) BETWEEN 1 AND 255
GROUP BY datasource
