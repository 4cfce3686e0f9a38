WITH dated AS (
    SELECT
        *,
        year(datetime)::INT AS year,
        quarter(datetime)::INT AS quarter,
        month(datetime)::INT AS month,
        coalesce(year(datetime) BETWEEN 2010 AND 2024, false) AS inside
    FROM fact_trips
)
SELECT
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    year,
    quarter,
    month,
    count(*) AS trips,
    count(DISTINCT location_orig_id) AS origins,
    count(DISTINCT datasource_id) AS datasources
FROM dated WHERE inside
GROUP BY ROLLUP (year, quarter, month)
UNION ALL
SELECT
    'outside', NULL, NULL, NULL,
    count(*), count(DISTINCT location_orig_id), count(DISTINCT datasource_id)
FROM dated WHERE NOT inside
