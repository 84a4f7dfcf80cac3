-- Every resource in every slot.
SELECT school_id, target, resource, class_date, session, date_label, week_no, day_name,
       CASE WHEN is_closed THEN 'holiday' WHEN c.detail IS NULL THEN 'free' ELSE 'booking' END AS status,
       CASE WHEN is_closed THEN 'PH' ELSE c.detail END AS detail,
       CASE WHEN NOT is_closed THEN c.hours END AS hours,
       CASE WHEN NOT is_closed THEN c.students END AS students
FROM (SELECT DISTINCT school_id, target, resource FROM booking_cells)
JOIN school_slots USING (school_id)
LEFT JOIN booking_cells c USING (school_id, target, resource, class_date, session)
