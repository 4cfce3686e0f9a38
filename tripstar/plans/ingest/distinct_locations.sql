-- uses: mentions
SELECT
    ['origin', 'destination'][m.role + 1] AS role,
    longitude,
    latitude,
    region,
    min(row_seq) AS first_row_seq,
    count(*) AS mentions,
    row_number() OVER (ORDER BY m.role, min(row_seq)) AS position
FROM mentions m
GROUP BY m.role, longitude, latitude, region
