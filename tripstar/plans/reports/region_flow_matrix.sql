-- uses: departures
WITH flows AS (
    SELECT f.region AS origin_region, d.region AS destination_region, count(*) AS trips
    FROM departures f JOIN dim_location d ON d.id = f.location_dest_id
    GROUP BY ALL
)
SELECT
    f.*,
    coalesce(back.trips, 0) AS return_trips,
    f.trips / sum(f.trips) OVER (PARTITION BY f.origin_region) AS share
FROM flows f
LEFT JOIN flows back
    ON back.origin_region IS NOT DISTINCT FROM f.destination_region
    AND back.destination_region IS NOT DISTINCT FROM f.origin_region
