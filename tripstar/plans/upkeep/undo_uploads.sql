-- uses: ingest_trips, labelled_facts
SELECT
    id, location_orig_id, location_dest_id, datasource_id, f.datetime, upload_id, row_seq,
    origin_region, destination_region, source_name
FROM ingest_trips f JOIN raw_trips USING (row_seq) ANTI JOIN withdraw_requests USING (upload_id)
UNION ALL BY NAME
FROM labelled_facts
