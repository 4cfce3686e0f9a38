-- uses: trip_distances
SELECT
    region,
    datasource_id,
    count(*) AS trips,
    count(km) AS measured_trips,
    sum(km) AS total_km,
    avg(km) AS mean_km,
    max(km) AS max_km
FROM trip_distances
GROUP BY ALL
