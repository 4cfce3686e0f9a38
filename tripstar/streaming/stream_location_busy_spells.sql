WITH marked AS (
    SELECT
        location_orig_id AS location_id,
        datetime,
        datetime - INTERVAL 30 MINUTE
            > lag(datetime) OVER (PARTITION BY location_orig_id ORDER BY datetime) AS after_break
    FROM fact_trips
    WHERE datetime IS NOT NULL
), numbered AS (
    SELECT
        *, count(*) FILTER (after_break) OVER (PARTITION BY location_id ORDER BY datetime) AS spell
    FROM marked
)
SELECT location_id, min(datetime) AS spell_start, max(datetime) AS spell_end, count(*) AS trips
FROM numbered
GROUP BY location_id, spell
HAVING count(*) > 1
