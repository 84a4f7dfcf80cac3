-- Each resource's totals over its streamed cells.
SELECT school_id, target, resource, count(*) AS n_cells,
       CAST(sum(CAST(hours AS DECIMAL(8, 2))) AS DOUBLE) AS exact_hours,
       CAST(trunc(sum(CAST(hours AS DECIMAL(8, 2)))) AS BIGINT) AS total_hours,
       CASE WHEN target = 'Venue' THEN CAST(coalesce(sum(students), 0) AS BIGINT) END AS total_students
FROM stream_booking_cells
GROUP BY school_id, target, resource
