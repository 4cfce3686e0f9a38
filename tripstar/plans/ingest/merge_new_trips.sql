-- uses: unseen_trips as to_load, loaded
SELECT id, location_orig_id, location_dest_id, datasource_id, datetime, row_seq FROM loaded
