-- What must come back from the CSV files: the cells, with their slot key.
SELECT school_id, target, resource, class_date, session, class_date || ' 00:00:00|' || session AS slot_key,
       detail, hours, students
FROM booking_cells
