-- uses: first_sendings as to_load, loaded
SELECT id, location_orig_id, location_dest_id, datasource_id, f.datetime, upload_id, row_seq
FROM loaded f JOIN raw_trips USING (row_seq)
