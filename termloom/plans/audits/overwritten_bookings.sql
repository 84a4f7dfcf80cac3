-- Every booking that loses its cell, beside the winner.
SELECT l.export_id, l.row_no, target, school_id, resource, class_date, session, CAST(l.hours AS DOUBLE) AS hours,
       w.export_id AS winner_export_id, w.row_no AS winner_row_no,
       CASE WHEN l.detail = w.detail THEN 'copy'
            WHEN l.start_min < w.end_min AND w.start_min < l.end_min THEN 'overlap'
            ELSE 'separate' END AS loss_kind
FROM cell_entries l JOIN cell_entries w USING (school_id, target, resource, class_date, session)
WHERE w.wins AND NOT l.wins
