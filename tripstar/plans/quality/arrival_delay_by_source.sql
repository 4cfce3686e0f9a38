-- uses: staged
WITH micros AS (
    SELECT datasource, epoch_us(received_at) - epoch_us(datetime) AS us
    FROM staged JOIN trip_uploads USING (upload_id)
    WHERE datetime IS NOT NULL
), delays AS (
    SELECT datasource, us // 1000000 - (us % 1000000 < 0)::INT AS delay FROM micros
)
SELECT
    datasource,
    count(*) AS trips,
    count(*) FILTER (delay < 0) AS early_trips,
    count(*) FILTER (delay > 604800) AS late_trips,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY datasource
