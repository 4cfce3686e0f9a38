-- uses: departures
SELECT
    region,
    dayofweek(datetime)::INT AS day_of_week,
    rpad(dayname(datetime), 9, ' ') AS day_name,
    hour(datetime)::INT AS hour,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM departures
WHERE datetime IS NOT NULL
GROUP BY 1, 2, 3, 4
