-- The last copy of each booking in the newest export of every list.
SELECT * EXCLUDE (week_day)
FROM booking_ingest
WHERE export_id IN (SELECT max(export_id) FROM booking_exports GROUP BY school_id, list_name)
QUALIFY row_number() OVER (
    PARTITION BY school_id, class_date, start_min, end_min, subject, task, module_code, gp, venue, staff
    ORDER BY export_id DESC, row_no DESC
) = 1
