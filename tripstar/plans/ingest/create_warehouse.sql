-- uses: calendar_days
SELECT
    'new' AS warehouse, *,
    0::BIGINT AS location_rows, 0::BIGINT AS datasource_rows, 0::BIGINT AS fact_rows
FROM calendar_days
UNION ALL
SELECT
    'stored', *,
    (SELECT count(*) FROM dim_location),
    (SELECT count(*) FROM dim_datasource),
    (SELECT count(*) FROM fact_trips)
FROM calendar_days
