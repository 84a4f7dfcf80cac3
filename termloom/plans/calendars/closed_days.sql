-- The days of each school's calendar that are a weekend, a holiday or suspended.
WITH entries AS (
    SELECT text_id AS school_id, holiday_date AS class_date, description, 'holiday' AS cause
    FROM text_holidays WHERE kind = 'school' AND is_used
    UNION ALL
    SELECT text_id, suspended_date, description, 'suspension' FROM text_suspensions WHERE kind = 'school'
)
SELECT school_id, class_date,
       coalesce(bool_or(list_contains(weekends, day_name)), false) AS is_weekend,
       coalesce(bool_or(cause = 'holiday'), false) AS is_holiday,
       coalesce(bool_or(cause = 'suspension'), false) AS is_suspended,
       string_agg(DISTINCT description, '; ' ORDER BY description) AS descriptions
FROM academic_calendar JOIN schools USING (school_id) LEFT JOIN entries USING (school_id, class_date)
GROUP BY school_id, class_date
HAVING is_weekend OR is_holiday OR is_suspended
