-- The records of the readable files, in the shape of raw trips.
-- uses: read_trip_csv
SELECT *, file_id AS upload_id, row_number() OVER (ORDER BY file_id, record_no) AS row_seq
FROM read_trip_csv
