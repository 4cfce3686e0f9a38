-- When all rows arrive together, the copy with the lowest row_seq is passed on.
SELECT
    nullif(region, '') AS region,
    nullif(origin_coord, '') AS origin_coord,
    nullif(destination_coord, '') AS destination_coord,
    nullif(datetime, '') AS datetime,
    nullif(datasource, '') AS datasource,
    min(row_seq) AS row_seq,
    arg_min(upload_id, row_seq) AS upload_id
FROM raw_trips
GROUP BY 1, 2, 3, 4, 5
