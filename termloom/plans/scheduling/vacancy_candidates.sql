-- Every vacancy with every colleague who could cover it.
WITH experience AS (
    SELECT school_id, subject, staff AS candidate, count(DISTINCT class_date) AS days_taught
    FROM booking_ingest
    WHERE subject <> '' AND staff NOT IN ('', 'TBA')
    GROUP BY ALL
), present AS (
    SELECT school_id, resource AS candidate, class_date, session
    FROM timetable_build
    WHERE target = 'Staff' AND status = 'free'
    EXCEPT
    SELECT school_id, staff, class_date, session FROM leave_overlay
)
SELECT *
FROM vacancies
JOIN experience USING (school_id, subject)
JOIN present USING (school_id, candidate, class_date, session)
WHERE candidate <> staff
