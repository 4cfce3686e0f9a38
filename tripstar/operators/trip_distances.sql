-- Each fact that has an origin, with its region and, if both ends are numeric, its length.
-- uses: departures, numeric_locations
SELECT
    f.*,
    CASE WHEN o.id IS NOT NULL AND d.id IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(d.y - o.y) / 2), 2)
        + cos(radians(o.y)) * cos(radians(d.y)) * pow(sin(radians(d.x - o.x) / 2), 2)
    ))) END AS km
FROM departures f
LEFT JOIN numeric_locations o ON o.id = f.location_orig_id
LEFT JOIN numeric_locations d ON d.id = f.location_dest_id
