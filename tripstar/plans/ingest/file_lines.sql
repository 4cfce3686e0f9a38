-- The lines of the uploaded files as lists of unquoted fields. The header has number 0.
WITH texts AS (
    SELECT
        file_id,
        list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n'),
            lambda line: regexp_matches(line, '[^ \t]')
        ) AS lines
    FROM trip_files
), numbered AS (
    SELECT file_id, unnest(range(len(lines))) AS record_no, unnest(lines) AS line FROM texts
)
SELECT
    file_id,
    record_no,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
FROM numbered
