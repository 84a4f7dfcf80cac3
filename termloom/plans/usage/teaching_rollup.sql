-- Teaching volume at five depths.
SELECT CAST(4 - bit_count(grouping(school_id, module_code, subject, task)) AS INT) AS depth,
       school_id, module_code, subject, task, count(*) AS n_bookings, CAST(sum(minutes) AS BIGINT) AS taught_minutes,
       CAST(coalesce(sum(minutes * students), 0) AS BIGINT) AS student_minutes,
       count(DISTINCT school_id || ':' || staff) AS n_staff
FROM taught_bookings
GROUP BY ROLLUP (school_id, module_code, subject, task)
HAVING count(*) > 0
