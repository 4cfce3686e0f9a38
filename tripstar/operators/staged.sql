-- Raw trips with their parsed points and time, and the list of load rules that each breaks.
WITH parsed AS (
    SELECT
        row_seq,
        upload_id,
        nullif(region, '') AS region,
        nullif(datasource, '') AS datasource,
        trim(datetime, ' ') AS time_text,
        regexp_extract(origin_coord, 'POINT \(([-\p{Nd}.]+) ([-\p{Nd}.]+)\)', ['x', 'y']) AS o,
        regexp_extract(destination_coord, 'POINT \(([-\p{Nd}.]+) ([-\p{Nd}.]+)\)', ['x', 'y']) AS d
    FROM raw_trips
), typed AS (
    SELECT
        row_seq,
        upload_id,
        region,
        datasource,
        CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(
            time_text,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d'
            || '(:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?)?'
        ) THEN try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        END AS datetime,
        nullif(o.x, '') AS origin_longitude,
        nullif(o.y, '') AS origin_latitude,
        nullif(d.x, '') AS destin_longitude,
        nullif(d.y, '') AS destin_latitude
    FROM parsed
)
SELECT
    *,
    list_sort(list_distinct([
        CASE WHEN origin_longitude IS NULL THEN 'origin_point' END,
        CASE WHEN destin_longitude IS NULL THEN 'destination_point' END,
        CASE WHEN length(origin_longitude) > 25 OR length(origin_latitude) > 25
            OR length(destin_longitude) > 25 OR length(destin_latitude) > 25
            THEN 'coordinate_length' END,
        CASE WHEN datasource IS NULL THEN 'datasource_missing' END,
        CASE WHEN length(datasource) > 255 THEN 'datasource_length' END,
        CASE WHEN length(region) > 100 THEN 'region_length' END
    ])) AS broken
FROM typed
