-- The half-days of each school's calendar.
WITH spans AS (
    SELECT school_id,
           CASE WHEN start_year BETWEEN 1900 AND 2199 THEN TRY(make_date(start_year, start_month, 1)) END AS first_day,
           CASE WHEN end_year IS NULL AND end_month IS NULL THEN 365
                WHEN end_year BETWEEN 1900 AND 2199 THEN TRY(make_date(end_year, end_month, 1)) - first_day
           END AS n_days
    FROM schools
), days AS (
    SELECT school_id, first_day, CAST(unnest(range(n_days)) AS INT) AS day_no FROM spans WHERE first_day IS NOT NULL
)
SELECT school_id, first_day + day_no AS class_date, unnest(['AM', 'PM']) AS session,
       strftime(class_date, '%d-%b-%Y') AS date_label, day_no // 7 + 1 AS week_no,
       strftime(class_date, '%a') AS day_name
FROM days
