-- uses: file_lines
SELECT
    file_id,
    file_name,
    CASE
        WHEN count(fields) = 0 THEN 'empty'
        WHEN NOT list_has_all(
            arg_min(fields, record_no),
            ['region', 'origin_coord', 'destination_coord', 'datetime', 'datasource']
        ) THEN 'missing_column'
        WHEN count(DISTINCT len(fields)) > 1 THEN 'ragged'
        ELSE 'readable'
    END AS status,
    coalesce(max(record_no), 0) AS record_count
FROM trip_files LEFT JOIN file_lines USING (file_id)
GROUP BY file_id, file_name
