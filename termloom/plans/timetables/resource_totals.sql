-- Each resource's totals over all its cells, and the headers that carry them.
SELECT school_id, target, resource, count(*) AS n_cells, CAST(sum(hours) AS DOUBLE) AS exact_hours,
       CAST(trunc(sum(hours)) AS BIGINT) AS total_hours,
       CASE WHEN target = 'Venue' THEN CAST(coalesce(sum(students), 0) AS BIGINT) END AS total_students,
       resource || '(Hours:' || total_hours || ')' AS hours_header,
       resource || '(Student Number:' || total_students || ')' AS students_header
FROM cell_entries
WHERE wins
GROUP BY school_id, target, resource
