-- The load at every minute at which something starts, since only there can a peak begin.
WITH moments AS (
    SELECT school_id, class_date, moment, count(*) AS n_running, count(DISTINCT venue) AS n_venues,
           coalesce(sum(students), 0) AS n_students
    FROM (SELECT DISTINCT school_id, class_date, start_min AS moment FROM taught_bookings)
    JOIN taught_bookings USING (school_id, class_date)
    WHERE start_min <= moment AND moment < end_min
    GROUP BY ALL
), days AS (
    SELECT school_id, class_date, count(DISTINCT venue) AS venues_used FROM taught_bookings GROUP BY ALL
)
SELECT school_id, class_date, max(n_running) AS peak_bookings,
       first(moment ORDER BY n_running DESC, moment) AS peak_min, max(n_venues) AS peak_venues,
       CAST(max(n_students) AS BIGINT) AS peak_students, venues_used
FROM moments JOIN days USING (school_id, class_date)
GROUP BY ALL
