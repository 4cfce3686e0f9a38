-- uses: trip_ends, numeric_locations
WITH touches AS (
    SELECT area_id, e.id
    FROM trip_ends e
    JOIN numeric_locations l ON l.id = e.location_id
    JOIN report_areas
        ON x BETWEEN min_longitude AND max_longitude AND y BETWEEN min_latitude AND max_latitude
    WHERE year(datetime) BETWEEN 2010 AND 2024
        AND NOT isnan(max_longitude) AND NOT isnan(max_latitude)
), counts AS (
    SELECT
        area_id,
        area_name,
        count(DISTINCT id) AS trips,
        (
            SELECT coalesce(
                (max(datetime)::DATE - date_trunc('week', min(datetime))::DATE) // 7 + 1, 0
            )
            FROM fact_trips WHERE year(datetime) BETWEEN 2010 AND 2024
        ) AS weeks
    FROM report_areas LEFT JOIN touches USING (area_id)
    GROUP BY area_id, area_name
)
SELECT *, trips / nullif(weeks, 0) AS weekly_average FROM counts
