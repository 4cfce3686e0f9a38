WITH bags AS (
    SELECT
        upload_id,
        list_sort(list(list_transform(
            [region, origin_coord, destination_coord, datetime, datasource],
            lambda field: coalesce(field, '')
        ))) AS bag
    FROM raw_trips
    GROUP BY upload_id
)
SELECT
    upload_id, min(upload_id) OVER (PARTITION BY bag) AS original_upload_id, len(bag) AS row_count
FROM bags
QUALIFY upload_id > original_upload_id
