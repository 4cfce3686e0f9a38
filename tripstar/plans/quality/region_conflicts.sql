-- uses: mentions
WITH counted AS (
    SELECT *, count(region) OVER (PARTITION BY longitude, latitude, region) AS votes FROM mentions
)
SELECT
    longitude,
    latitude,
    count(DISTINCT region) AS region_count,
    count(*) AS mentions,
    first(region ORDER BY role, row_seq) AS first_region,
    first(region ORDER BY votes DESC, region) AS majority_region,
    max(votes) AS majority_mentions
FROM counted
GROUP BY longitude, latitude
HAVING region_count > 1
