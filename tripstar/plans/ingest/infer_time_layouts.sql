-- uses: staged
WITH layouts(nth, layout, pattern, y, m, d) AS (
    VALUES
        (1, 'MM/dd/yyyy', '(\d\d?)/(\d\d?)/(\d{4})', 3, 1, 2),
        (2, 'dd/MM/yyyy', '(\d\d?)/(\d\d?)/(\d{4})', 3, 2, 1),
        (3, 'MM-dd-yyyy', '(\d\d?)-(\d\d?)-(\d{4})', 3, 1, 2),
        (4, 'dd-MM-yyyy', '(\d\d?)-(\d\d?)-(\d{4})', 3, 2, 1),
        (5, 'MM.dd.yyyy', '(\d\d?)\.(\d\d?)\.(\d{4})', 3, 1, 2),
        (6, 'dd.MM.yyyy', '(\d\d?)\.(\d\d?)\.(\d{4})', 3, 2, 1),
        (7, 'yyyy/MM/dd', '(\d{4})/(\d\d?)/(\d\d?)', 1, 2, 3)
), shaped AS (
    SELECT
        row_seq, upload_id, layouts.*,
        regexp_extract_all(datetime, '\d+') AS numbers,
        regexp_extract(datetime, '[ T]\d\d:[\d:.]+') AS clock
    FROM raw_trips JOIN layouts ON regexp_full_match(
        trim(datetime, ' '),
        pattern || '([ T]([01]\d|2[0-3]):[0-5]\d'
        || '(:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?)?'
    )
    WHERE NOT regexp_matches(datetime, '^ *\d{4}-')
), fits AS (
    SELECT
        *,
        try_cast(
            concat_ws('-', numbers[y], numbers[m], numbers[d]) || clock AS TIMESTAMP
        ) AS read_time
    FROM shaped
    WHERE numbers[y] <> '0000' AND read_time IS NOT NULL
    QUALIFY nth = first_value(nth) OVER (PARTITION BY upload_id ORDER BY row_seq, nth)
)
SELECT
    row_seq,
    staged.upload_id,
    if(datetime IS NULL, layout, 'iso') AS layout,
    coalesce(datetime, read_time) AS datetime
FROM staged LEFT JOIN fits USING (row_seq)
