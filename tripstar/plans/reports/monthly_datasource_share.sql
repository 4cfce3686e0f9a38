-- uses: departures
WITH shares AS (
    SELECT
        region,
        date_trunc('month', datetime)::DATE AS month_start,
        source_name,
        count(*) AS trips,
        count(*) / sum(count(*)) OVER (PARTITION BY region, month_start) AS share
    FROM departures LEFT JOIN dim_datasource s ON s.id = datasource_id
    WHERE datetime IS NOT NULL
    GROUP BY region, month_start, source_name
)
SELECT
    *,
    (
        SELECT max(CASE WHEN p.source_name IS NOT DISTINCT FROM s.source_name THEN share ELSE 0 END)
        FROM shares p
        WHERE p.region IS NOT DISTINCT FROM s.region
            AND p.month_start = s.month_start - INTERVAL 1 MONTH
    ) AS previous_share
FROM shares s
