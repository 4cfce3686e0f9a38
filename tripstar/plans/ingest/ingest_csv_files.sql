-- uses: file_trips as raw_trips, ingest_landing_stream as facts
SELECT
    f.id, location_orig_id, location_dest_id, datasource_id, f.datetime,
    file_id, record_no, origin_region, destination_region, source_name
FROM facts f JOIN raw_trips USING (row_seq)
