-- When all facts arrive together, a pair is announced with its lowest trip.
-- uses: trip_ends
SELECT datasource_id, source_name, region, min(e.id) AS trip_id
FROM trip_ends e LEFT JOIN dim_datasource s ON s.id = datasource_id
GROUP BY ALL
