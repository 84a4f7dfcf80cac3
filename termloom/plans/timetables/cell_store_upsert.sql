-- The cells, with what the second of two loads did to each.
WITH loaded AS (
    SELECT *, export_id IN (SELECT export_id FROM booking_exports WHERE received_at < DATE '2023-10-15') AS is_first
    FROM cell_entries
)
SELECT school_id, target, resource, class_date, session, export_id, row_no, detail, CAST(hours AS DOUBLE) AS hours,
       students,
       CASE WHEN bool_and(is_first) OVER cell THEN 'untouched'
            WHEN NOT bool_or(is_first) OVER cell THEN 'inserted'
            WHEN is_first THEN 'stale'
            ELSE 'updated' END AS outcome
FROM loaded
WINDOW cell AS (PARTITION BY school_id, target, resource, class_date, session)
QUALIFY wins
