SELECT
    datasource AS source_name,
    min(row_seq) AS first_row_seq,
    count(*) AS mentions,
    row_number() OVER (ORDER BY min(row_seq)) AS position
FROM raw_trips
WHERE datasource <> ''
GROUP BY datasource
