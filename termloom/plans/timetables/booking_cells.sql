-- The last valid booking per resource and half-day.
SELECT school_id, target, resource, class_date, session, export_id, row_no, detail, CAST(hours AS DOUBLE) AS hours,
       students, n_bookings
FROM cell_entries
WHERE wins
