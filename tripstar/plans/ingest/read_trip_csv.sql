-- uses: file_lines, check_trip_csv
SELECT
    file_id,
    r.record_no,
    nullif(r.fields[list_position(h.fields, 'region')], '') AS region,
    nullif(r.fields[list_position(h.fields, 'origin_coord')], '') AS origin_coord,
    nullif(r.fields[list_position(h.fields, 'destination_coord')], '') AS destination_coord,
    nullif(r.fields[list_position(h.fields, 'datetime')], '') AS datetime,
    nullif(r.fields[list_position(h.fields, 'datasource')], '') AS datasource
FROM check_trip_csv JOIN file_lines h USING (file_id) JOIN file_lines r USING (file_id)
WHERE status = 'readable' AND h.record_no = 0 AND r.record_no > 0
