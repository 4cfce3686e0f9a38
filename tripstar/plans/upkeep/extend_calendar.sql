WITH days AS (
    SELECT
        unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT year(datetime) AS y FROM fact_trips)
    WHERE y NOT BETWEEN 2010 AND 2024
)
SELECT
    5479 + row_number() OVER (ORDER BY d) AS time_id,
    d AS full_date,
    day(d)::INT AS day,
    month(d)::INT AS month,
    year(d)::INT AS year,
    quarter(d)::INT AS quarter,
    weekofyear(d)::INT AS week_of_year,
    dayofweek(d)::INT AS day_of_week,
    rpad(dayname(d), 9, ' ') AS day_name,
    rpad(monthname(d), 9, ' ') AS month_name,
    'Q' || quarter(d) AS quarter_name,
    NULL::INT AS fiscal_year,
    NULL::INT AS fiscal_quarter
FROM days
