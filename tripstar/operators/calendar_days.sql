-- The calendar of a new warehouse.
SELECT
    d - DATE '2009-12-31' AS time_id,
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
FROM (SELECT DATE '2010-01-01' + unnest(range(5479))::INT AS d)
