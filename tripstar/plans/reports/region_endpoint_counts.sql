-- uses: trip_ends
SELECT
    region,
    count(*) AS trip_count,
    count(DISTINCT id) AS distinct_trips,
    count(DISTINCT location_id) AS locations,
    row_number() OVER (ORDER BY count(*) DESC, region NULLS LAST) AS region_rank
FROM trip_ends
GROUP BY region
