-- The first copy of each booking, with counts of all its copies.
SELECT export_id, row_no, school_id, class_date, start_min, end_min, subject, task, module_code, gp, venue, staff,
       count(*) OVER copies AS n_copies,
       count(DISTINCT export_id) OVER copies AS n_exports,
       max(export_id) OVER copies AS last_export_id
FROM booking_ingest
WINDOW copies AS (PARTITION BY school_id, class_date, start_min, end_min, subject, task, module_code, gp, venue, staff)
QUALIFY row_number() OVER (copies ORDER BY export_id, row_no) = 1
