-- uses: mentions
SELECT
    longitude,
    latitude,
    count(*) FILTER (role = 0) AS origin_rows,
    count(*) FILTER (role = 1) AS destination_rows,
    (SELECT count(*) FROM dim_location l
        WHERE l.longitude = m.longitude AND l.latitude = m.latitude) AS stored_matches
FROM mentions m
GROUP BY longitude, latitude
