-- uses: staged, loadable as to_load, loaded
SELECT
    s.row_seq,
    CASE WHEN len(broken) = 0 THEN 'loaded' ELSE 'quarantined' END AS outcome,
    f.id AS fact_id,
    f.location_orig_id,
    f.location_dest_id,
    f.datasource_id,
    f.datetime,
    nullif(array_to_string(broken, ','), '') AS reasons
FROM staged s LEFT JOIN loaded f USING (row_seq)
