-- For each class on a closed day, the first later slot in which its teacher and venue are free.
WITH hidden AS (
    SELECT export_id, row_no, school_id, class_date, staff, venue
    FROM current_bookings JOIN school_slots USING (school_id, class_date, session)
    WHERE is_closed AND staff IS NOT NULL AND venue IS NOT NULL
), proposals AS (
    SELECT export_id, row_no, s.class_date AS makeup_date, s.session AS makeup_session
    FROM hidden h
    JOIN timetable_build s ON s.school_id = h.school_id AND s.target = 'Staff' AND s.resource = h.staff
    JOIN timetable_build v ON v.school_id = h.school_id AND v.target = 'Venue' AND v.resource = h.venue
        AND v.class_date = s.class_date AND v.session = s.session
    WHERE s.class_date > h.class_date AND s.status = 'free' AND v.status = 'free'
    QUALIFY row_number() OVER (PARTITION BY export_id, row_no ORDER BY s.class_date, s.session) = 1
)
SELECT *, CAST(makeup_date - class_date AS INT) AS wait_days FROM hidden LEFT JOIN proposals USING (export_id, row_no)
