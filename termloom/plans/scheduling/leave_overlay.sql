-- The open staff slots that some saved sheet marks as leave.
SELECT school_id, resource AS staff, class_date, session, status AS previous_status, detail AS displaced_detail,
       hours AS displaced_hours
FROM timetable_build
SEMI JOIN (SELECT * FROM sheet_cell_status WHERE sheet_name = 'Staff' AND status = 'leave')
    USING (school_id, resource, class_date, session)
WHERE target = 'Staff' AND status <> 'holiday'
