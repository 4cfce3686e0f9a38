-- uses: departures
SELECT
    region,
    (row_number() OVER (
        PARTITION BY region ORDER BY count(*) DESC, location_orig_id, location_dest_id
    ))::INT AS route_rank,
    location_orig_id,
    location_dest_id,
    count(*) AS trips,
    count(DISTINCT datasource_id) AS datasources,
    max(datetime) AS last_seen
FROM departures
WHERE location_orig_id <> location_dest_id
GROUP BY region, location_orig_id, location_dest_id
QUALIFY route_rank <= 10
