-- uses: staged
SELECT
    region,
    date_trunc('hour', datetime) AS hour_start,
    count(*) AS trips,
    count(*) FILTER (len(broken) > 0) AS bad_rows,
    max(datetime) AS last_trip
FROM staged
WHERE datetime IS NOT NULL
GROUP BY ALL
