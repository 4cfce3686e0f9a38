-- The first row of each loadable trip that no stored fact equals.
-- uses: loadable
SELECT * FROM loadable t
WHERE NOT EXISTS (
    SELECT 1 FROM fact_trips f
    JOIN dim_location o ON o.id = f.location_orig_id
    JOIN dim_location d ON d.id = f.location_dest_id
    JOIN dim_datasource s ON s.id = f.datasource_id
    WHERE o.longitude = t.origin_longitude AND o.latitude = t.origin_latitude
        AND d.longitude = t.destin_longitude AND d.latitude = t.destin_latitude
        AND s.source_name = t.datasource AND f.datetime IS NOT DISTINCT FROM t.datetime
)
QUALIFY row_seq = min(row_seq) OVER (
    PARTITION BY
        origin_longitude, origin_latitude, destin_longitude, destin_latitude, datasource, datetime
)
