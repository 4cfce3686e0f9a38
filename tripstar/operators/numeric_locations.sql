-- The locations that are places on the globe, in degrees and in hundredths of a degree.
WITH exact AS (
    SELECT
        *,
        try_cast(longitude AS DECIMAL(33, 30)) AS exact_x,
        try_cast(latitude AS DECIMAL(33, 30)) AS exact_y
    FROM dim_location
    WHERE regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?')
)
SELECT
    *,
    try_cast(longitude AS DOUBLE) AS x,
    try_cast(latitude AS DOUBLE) AS y,
    floor(exact_x * 100::DECIMAL(3, 0))::INT AS cell_x,
    floor(exact_y * 100::DECIMAL(3, 0))::INT AS cell_y
FROM exact
WHERE abs(exact_x) <= 180 AND abs(exact_y) <= 90
