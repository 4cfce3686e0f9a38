-- Each fact with the region of its origin.
SELECT f.*, l.region FROM fact_trips f JOIN dim_location l ON l.id = f.location_orig_id
