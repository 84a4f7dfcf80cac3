-- The valid bookings of each cell, with the one that wins it marked.
SELECT *, row_number() OVER (cell ORDER BY export_id DESC, row_no DESC) = 1 AS wins, count(*) OVER cell AS n_bookings
FROM labelled_rows
WHERE NOT is_trailer
WINDOW cell AS (PARTITION BY school_id, target, resource, class_date, session)
