-- Ten metres are less than 0.0001 degrees of latitude.
-- uses: mentions, numeric_locations
WITH unseen AS (
    SELECT DISTINCT
        longitude, latitude, try_cast(longitude AS DOUBLE) AS x, try_cast(latitude AS DOUBLE) AS y
    FROM mentions ANTI JOIN dim_location USING (longitude, latitude)
    WHERE regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?')
        AND abs(try_cast(longitude AS DECIMAL(33, 30))) <= 180
        AND abs(try_cast(latitude AS DECIMAL(33, 30))) <= 90
), near AS (
    SELECT
        p.longitude,
        p.latitude,
        l.id AS location_id,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(l.y - p.y) / 2), 2)
            + cos(radians(p.y)) * cos(radians(l.y)) * pow(sin(radians(l.x - p.x) / 2), 2)
        ))) AS distance_m
    FROM unseen p JOIN numeric_locations l ON l.y BETWEEN p.y - 0.0001 AND p.y + 0.0001
), nearest AS (
    SELECT * FROM near WHERE round(distance_m * 1000) <= 10000
    QUALIFY row_number() OVER (
        PARTITION BY longitude, latitude ORDER BY round(distance_m * 1000), location_id
    ) = 1
)
SELECT longitude, latitude, location_id, distance_m
FROM unseen LEFT JOIN nearest USING (longitude, latitude)
