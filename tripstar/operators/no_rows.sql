-- Stands in for any table of a new, empty warehouse.
SELECT 0::BIGINT AS id, '' AS region, '' AS longitude, '' AS latitude, '' AS source_name
WHERE false
