-- uses: staged, mentions, accepted
WITH uploads AS (
    SELECT
        upload_id,
        any_value(file_name) AS file_name,
        count(row_seq) AS rows_read,
        count(*) FILTER (len(broken) > 0) AS bad_rows
    FROM staged FULL JOIN trip_uploads USING (upload_id)
    GROUP BY upload_id
), new_names AS (
    SELECT min(upload_id) AS upload_id
    FROM accepted ANTI JOIN dim_datasource ON datasource = source_name
    GROUP BY datasource
), new_points AS (
    SELECT upload_id, role
    FROM mentions ANTI JOIN dim_location USING (longitude, latitude)
    WHERE upload_id IN (SELECT upload_id FROM accepted)
    QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY upload_id, role) = 1
)
SELECT
    upload_id,
    file_name,
    CASE WHEN bad_rows > 0 THEN 'rejected' ELSE 'loaded' END AS status,
    rows_read,
    bad_rows,
    CASE WHEN bad_rows > 0 THEN 0 ELSE rows_read END AS facts_added,
    (SELECT count(*) FROM accepted WHERE upload_id = u.upload_id AND datetime IS NULL)
        AS null_times,
    (SELECT count(*) FROM new_names WHERE upload_id = u.upload_id) AS new_datasources,
    (SELECT count(*) FROM new_points WHERE upload_id = u.upload_id AND role = 0) AS new_origins,
    (SELECT count(*) FROM new_points WHERE upload_id = u.upload_id AND role = 1) AS new_destinations
FROM uploads u
