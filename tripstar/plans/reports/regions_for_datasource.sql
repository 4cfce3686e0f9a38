-- uses: trip_ends
SELECT region
FROM trip_ends JOIN dim_datasource s ON s.id = datasource_id
WHERE source_name = 'cheap_mobile'
GROUP BY region
ORDER BY region NULLS LAST
