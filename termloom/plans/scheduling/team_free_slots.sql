-- The slots in which all teachers of a module are free.
WITH members AS (
    SELECT DISTINCT school_id, module_code, 'Staff' AS target, staff AS resource
    FROM booking_ingest
    WHERE staff IS NOT NULL AND module_code <> ''
), slots AS (
    SELECT school_id, module_code, week_no, class_date, session, count(*) AS n_staff, bool_and(status = 'free') AS suits
    FROM members JOIN timetable_build USING (school_id, target, resource)
    GROUP BY ALL
)
SELECT school_id, module_code, week_no, n_staff, CAST(count(*) FILTER (suits) AS INT) AS n_slots,
       min(class_date) FILTER (suits) AS first_date,
       first(session ORDER BY class_date, session) FILTER (suits) AS first_session
FROM slots
GROUP BY ALL
