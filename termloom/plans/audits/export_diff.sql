-- The lessons whose sets of placements differ between successive exports of a list.
WITH pairs AS (
    SELECT export_id, lag(export_id) OVER (PARTITION BY school_id, list_name ORDER BY export_id) AS previous_export_id
    FROM booking_exports
    QUALIFY previous_export_id IS NOT NULL
), placements AS (
    SELECT DISTINCT export_id AS listed_in, class_date, subject, task, module_code, gp, start_min, end_min,
           coalesce('=' || venue, '') AS venue, coalesce('=' || staff, '') AS staff
    FROM booking_ingest
), lessons AS (
    SELECT listed_in, class_date, subject, task, module_code, gp, count(*) AS n,
           list_sort(list((start_min, end_min, venue, staff))) AS everything,
           list_sort(list(DISTINCT (start_min, end_min))) AS times,
           list_sort(list(DISTINCT venue)) AS venues, list_sort(list(DISTINCT staff)) AS teachers
    FROM placements
    GROUP BY listed_in, class_date, subject, task, module_code, gp
)
SELECT export_id, class_date, subject, task, module_code, gp, previous_export_id,
       CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after,
       coalesce(a.times <> b.times, false) AS time_changed, coalesce(a.venues <> b.venues, false) AS venue_changed,
       coalesce(a.teachers <> b.teachers, false) AS staff_changed
FROM (SELECT * FROM pairs JOIN lessons ON listed_in = previous_export_id) b
FULL JOIN (SELECT * FROM pairs JOIN lessons ON listed_in = export_id) a
    USING (export_id, previous_export_id, class_date, subject, task, module_code, gp)
WHERE a.everything IS DISTINCT FROM b.everything
