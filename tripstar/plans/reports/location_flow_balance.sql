-- uses: trip_ends
SELECT
    l.id AS location_id,
    l.region,
    count(*) FILTER (location_orig_id = l.id) AS departures,
    count(*) FILTER (location_dest_id = l.id) AS arrivals,
    count(*) FILTER (location_orig_id = location_dest_id) AS round_trips,
    arrivals - departures AS net_arrivals,
    max(datetime) AS last_used
FROM dim_location l LEFT JOIN trip_ends e ON e.location_id = l.id
GROUP BY l.id, l.region
