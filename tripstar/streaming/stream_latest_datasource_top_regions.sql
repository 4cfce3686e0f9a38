-- uses: busiest_regions, latest_datasource_per_region
SELECT
    region_rank::INT AS region_rank, b.region, trip_count,
    latest_datasource, datasource_id, latest_datetime
FROM busiest_regions b
LEFT JOIN latest_datasource_per_region l ON l.region IS NOT DISTINCT FROM b.region
