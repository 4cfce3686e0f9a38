-- uses: region_days
SELECT
    *,
    avg(trips) OVER (PARTITION BY region ORDER BY trip_date ROWS 6 PRECEDING) AS average_7d,
    (sum(trips) OVER (PARTITION BY region ORDER BY trip_date))::BIGINT AS running_trips
FROM region_days
