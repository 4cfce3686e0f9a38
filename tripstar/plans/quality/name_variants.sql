WITH spellings AS (
    SELECT
        column_name, spelling, lower(nfc_normalize(trim(spelling, ' '))) AS folded,
        count(*) AS row_count
    FROM raw_trips UNPIVOT (spelling FOR column_name IN (region, datasource))
    GROUP BY ALL
)
SELECT
    *,
    first(spelling) OVER (
        PARTITION BY column_name, folded ORDER BY row_count DESC, spelling
    ) AS suggested
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
