-- uses: numeric_locations
WITH RECURSIVE dense AS (
    SELECT cell_x, cell_y, count(*) AS trips
    FROM fact_trips JOIN numeric_locations l ON l.id = location_orig_id
    GROUP BY cell_x, cell_y
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), reached AS (
    SELECT *, [cell_x, cell_y] AS start FROM dense
    UNION
    SELECT d.*, r.start
    FROM reached r
    JOIN dense d
        ON d.cell_x BETWEEN r.cell_x - 1 AND r.cell_x + 1
        AND d.cell_y BETWEEN r.cell_y - 1 AND r.cell_y + 1
), zoned AS (
    SELECT cell_x, cell_y, trips, min(start)[1] AS zone_x, min(start)[2] AS zone_y
    FROM reached GROUP BY ALL
)
SELECT *, (sum(trips) OVER (PARTITION BY zone_x, zone_y))::BIGINT AS zone_trips FROM zoned
