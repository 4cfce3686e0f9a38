-- uses: trip_ends
SELECT
    row_number() OVER (ORDER BY count(*) DESC, region NULLS LAST) AS region_rank,
    region,
    count(*) AS trip_count
FROM trip_ends
GROUP BY region
QUALIFY region_rank <= 2
