-- The teaching that is booked on each school's holidays.
SELECT school_id, class_date AS holiday_date, description, count(minutes) AS n_bookings,
       CAST(coalesce(sum(minutes), 0) AS BIGINT) AS lost_minutes, count(DISTINCT staff) AS n_staff,
       count(DISTINCT nullif(gp, '')) AS n_groups,
       CAST(coalesce(sum(minutes * students), 0) AS BIGINT) AS student_minutes
FROM school_holidays LEFT JOIN taught_bookings USING (school_id, class_date)
GROUP BY school_id, class_date, description
