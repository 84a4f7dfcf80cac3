-- The timetable with the days of each week side by side.
SELECT school_id, target, resource, week_no, session, min(class_date) AS week_start,
       max(detail) FILTER (day_name = 'Fri') AS fri, max(detail) FILTER (day_name = 'Sat') AS sat,
       max(detail) FILTER (day_name = 'Sun') AS sun, max(detail) FILTER (day_name = 'Mon') AS mon,
       max(detail) FILTER (day_name = 'Tue') AS tue, max(detail) FILTER (day_name = 'Wed') AS wed,
       max(detail) FILTER (day_name = 'Thu') AS thu,
       CAST(coalesce(sum(CAST(hours AS DECIMAL(8, 2))), 0) AS DOUBLE) AS hours
FROM timetable_build
GROUP BY school_id, target, resource, week_no, session
