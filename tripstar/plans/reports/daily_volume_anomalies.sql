-- uses: region_days
WITH compared AS (
    SELECT d.region, d.trip_date, d.trips, median(e.trips) AS expected
    FROM region_days d
    JOIN region_days e
        ON e.region IS NOT DISTINCT FROM d.region AND d.trip_date - e.trip_date IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT *, CASE WHEN trips > expected THEN 'spike' ELSE 'drop' END AS kind
FROM compared
WHERE abs(trips - expected) > expected / 2 AND pow(trips - expected, 2) > 16 * (expected + 1)
