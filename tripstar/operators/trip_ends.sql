-- Each fact with each location that is its origin or its destination.
SELECT f.*, l.id AS location_id, l.region
FROM fact_trips f JOIN dim_location l ON l.id = f.location_orig_id
UNION
SELECT f.*, l.id, l.region
FROM fact_trips f JOIN dim_location l ON l.id = f.location_dest_id
