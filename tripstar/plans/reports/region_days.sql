-- Each region's departures on every day from the first to the last trip within the calendar.
-- uses: departures
WITH used AS (
    SELECT region, datetime::DATE AS day FROM departures WHERE year(datetime) BETWEEN 2010 AND 2024
), days AS (
    SELECT
        region,
        unnest(generate_series(
            (SELECT min(day) FROM used), (SELECT max(day) FROM used), INTERVAL 1 DAY
        ))::DATE AS trip_date
    FROM (SELECT DISTINCT region FROM used)
)
SELECT d.region, trip_date, count(u.day) AS trips
FROM days d LEFT JOIN used u ON u.region IS NOT DISTINCT FROM d.region AND u.day = trip_date
GROUP BY ALL
