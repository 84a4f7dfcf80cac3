-- The timetable of the cell versions in force at the last export made before 15 November 2023.
WITH moment AS (
    SELECT max(export_id) AS as_of_export_id FROM booking_exports WHERE exported_at < TIMESTAMP '2023-11-15'
), in_force AS (
    SELECT * FROM cell_history JOIN moment ON from_export_id <= as_of_export_id
    WHERE to_export_id IS NULL OR to_export_id > as_of_export_id
)
SELECT r.school_id, r.target, r.resource, s.class_date, s.session, r.as_of_export_id,
       CASE WHEN is_closed THEN 'holiday' WHEN version_no IS NULL THEN 'free' ELSE 'booking' END AS status,
       CASE WHEN is_closed THEN 'PH' ELSE v.detail END AS detail, version_no, from_export_id, to_export_id
FROM (SELECT DISTINCT school_id, target, resource, as_of_export_id FROM in_force) r
JOIN school_slots s USING (school_id)
LEFT JOIN (SELECT *, false AS is_closed FROM in_force) v
    USING (school_id, target, resource, class_date, session, is_closed)
