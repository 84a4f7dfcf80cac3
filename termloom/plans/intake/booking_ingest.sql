-- The valid bookings: not a trailer, with a date and readable times.
SELECT export_id, row_no, school_id, class_date, session, start_min, end_min, CAST(hours AS DOUBLE) AS hours,
       coalesce(subject, '') AS subject, coalesce(task, '') AS task, coalesce(module_code, '') AS module_code,
       coalesce(gp, '') AS gp, venue, staff, students, coalesce(week_day, '') AS week_day
FROM parsed_rows
WHERE is_readable AND NOT is_trailer
