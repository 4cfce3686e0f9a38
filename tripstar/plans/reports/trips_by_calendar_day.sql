-- uses: calendar_days, extend_calendar
SELECT days.*, count(id) AS trips, count(DISTINCT datasource_id) AS datasources
FROM (FROM calendar_days UNION ALL FROM extend_calendar) days
LEFT JOIN fact_trips ON datetime::DATE = full_date
GROUP BY ALL
