-- The booked slots of teachers on leave, with the subject that they were to teach.
SELECT school_id, staff, class_date, session, subject
FROM leave_overlay JOIN cell_entries USING (school_id, staff, class_date, session)
WHERE target = 'Staff' AND wins
