-- uses: numeric_locations
SELECT
    id,
    longitude,
    latitude,
    min(id) OVER place AS canonical_id,
    count(DISTINCT [longitude, latitude]) OVER place AS spellings
FROM numeric_locations
WINDOW place AS (PARTITION BY exact_x, exact_y)
QUALIFY spellings > 1
