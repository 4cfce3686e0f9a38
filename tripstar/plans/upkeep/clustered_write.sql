SELECT f.*, l.region AS origin_region
FROM fact_trips f LEFT JOIN dim_location l ON l.id = f.location_orig_id
