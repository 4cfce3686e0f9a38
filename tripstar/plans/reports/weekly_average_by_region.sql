-- uses: region_days
WITH weekly AS (
    SELECT region, date_trunc('week', trip_date)::DATE AS monday, sum(trips)::BIGINT AS n
    FROM region_days GROUP BY ALL
)
SELECT
    region,
    sum(n)::BIGINT AS trips,
    count(*) AS weeks,
    avg(n) AS weekly_average,
    first(monday ORDER BY n DESC, monday) AS peak_week,
    max(n) AS peak_trips
FROM weekly
GROUP BY region
