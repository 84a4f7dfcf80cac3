-- The bookings in force on open days for which their school's calendar suspends classes.
SELECT export_id, row_no, school_id, class_date, start_min, end_min, subject, gp, venue, staff, descriptions
FROM current_bookings JOIN closed_days USING (school_id, class_date)
WHERE is_suspended AND NOT is_weekend AND NOT is_holiday
